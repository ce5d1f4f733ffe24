-- uses: source_trips
SELECT taxi_type, source_file, count(*) AS stored_rows,
       count(*) FILTER (isnan(fare_amount) IS NOT FALSE) AS null_fare_rows,
       count(*) FILTER (isnan(passenger_count) IS NOT FALSE) AS null_passenger_rows,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM source_trips
GROUP BY ALL
