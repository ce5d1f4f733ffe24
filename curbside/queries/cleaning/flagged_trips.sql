-- uses: judged_trips
SELECT taxi_type, source_file, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       passenger_count, trip_distance, fare_amount, tip_amount, total_amount, trip_duration_minutes, tip_pct,
       COLUMNS('^is_')
FROM judged_trips
