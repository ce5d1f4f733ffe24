-- uses: year_trips
SELECT taxi_type, borough, count(*) AS trips, count(*) FILTER (is_airport) AS airport_trips,
       avg(total_amount) AS avg_fare, avg(total_amount) FILTER (is_airport) AS airport_avg_fare,
       avg(total_amount) FILTER (NOT is_airport) AS other_avg_fare,
       avg(trip_distance) FILTER (is_airport) AS airport_avg_distance,
       avg(trip_distance) FILTER (NOT is_airport) AS other_avg_distance
FROM (
    SELECT t.*, pickup.borough, ('Airport' IN (pickup.service_zone, dropoff.service_zone)) IS TRUE AS is_airport
    FROM year_trips AS t
    LEFT JOIN zone_lookup AS pickup ON pickup.locationid = pu_location_id
    LEFT JOIN zone_lookup AS dropoff ON dropoff.locationid = do_location_id
)
GROUP BY ALL
