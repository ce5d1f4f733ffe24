-- uses: judged_trips
-- The valid rows, copies included, each with its trip's id.
SELECT md5(concat_ws('-', taxi_type, source_file, pickup_datetime, dropoff_datetime, pu_location_id,
                     do_location_id, coalesce(vendor_id::VARCHAR, 'null'), fare_amount, trip_distance)) AS trip_id,
       *
FROM judged_trips
WHERE is_valid_trip
