-- uses: judged_trips
SELECT taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount,
       trip_distance, count(*) AS source_rows, count(DISTINCT source_file) AS file_count,
       min(source_file) AS first_file, max(source_file) AS last_file
FROM judged_trips
WHERE is_valid_trip
GROUP BY ALL
HAVING count(*) > 1
