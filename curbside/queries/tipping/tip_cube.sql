-- uses: year_trips
SELECT taxi_type, dayofweek(pickup_date)::INTEGER AS day_of_week, pickup_hour, borough, month,
       count(*) AS trips, avg(tip_pct) AS avg_tip_pct
FROM year_trips LEFT JOIN zone_lookup ON locationid = pu_location_id
WHERE payment_type = 1
GROUP BY ALL
