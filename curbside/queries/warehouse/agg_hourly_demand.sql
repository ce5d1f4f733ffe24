-- uses: clean_trips
SELECT pickup_date, pickup_hour, taxi_type, pu_location_id AS location_id, borough, count(*) AS trip_count,
       avg(fare_amount) AS avg_fare, avg(tip_pct) AS avg_tip_pct
FROM clean_trips LEFT JOIN zone_lookup ON locationid = pu_location_id
GROUP BY ALL
