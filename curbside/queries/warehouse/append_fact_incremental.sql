-- uses: clean_trips
SELECT trip_id, taxi_type, pickup_datetime, pu_location_id, fare_amount, tip_amount, total_amount,
       if(file_month <= '2025-06', 1, 2) AS load_run
FROM clean_trips
WHERE file_month <= '2025-06'
   OR pickup_datetime > ALL (SELECT pickup_datetime FROM clean_trips WHERE file_month <= '2025-06')
