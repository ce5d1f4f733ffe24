-- uses: year_trips
SELECT grouping(taxi_type, month, borough)::INTEGER AS total_level, taxi_type, month, borough, count(*) AS trips,
       sum(total_amount)::DECIMAL(20, 2) AS revenue, avg(total_amount) AS avg_fare,
       100 * count(*) FILTER (is_cbd_trip) / trips AS cbd_share_pct,
       count(*) FILTER (payment_type = 1) AS card_trips, avg(tip_pct) FILTER (payment_type = 1) AS card_tip_pct,
       100 * count(*) FILTER (payment_type = 1 AND tip_amount = 0) / nullif(card_trips, 0) AS zero_tip_pct
FROM year_trips LEFT JOIN zone_lookup ON locationid = pu_location_id
GROUP BY CUBE (taxi_type, month, borough)
HAVING count(*) > 0
