-- uses: clean_trips
SELECT pickup_date, taxi_type, pu_location_id AS location_id, borough, zone, count(*) AS trip_count,
       sum(total_amount)::DECIMAL(20, 2) AS total_revenue, avg(fare_amount) AS avg_fare,
       avg(tip_pct) AS avg_tip_pct, avg(trip_distance) AS avg_trip_distance,
       avg(trip_duration_minutes) AS avg_trip_duration_minutes, count(*) FILTER (is_cbd_trip) AS cbd_trip_count
FROM clean_trips LEFT JOIN zone_lookup ON locationid = pu_location_id
GROUP BY ALL
