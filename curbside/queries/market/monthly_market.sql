-- uses: year_trips
SELECT month, taxi_type, count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
       count(*) FILTER (is_cbd_trip) AS cbd_trips, 100 * cbd_trips / trips AS cbd_share_pct
FROM year_trips
GROUP BY month, taxi_type
