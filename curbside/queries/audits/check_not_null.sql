-- uses: staged_trips
SELECT unnest(list_where(['pickup_datetime', 'pu_location_id'], [pickup_datetime IS NULL, pu_location_id IS NULL]))
           AS column_name,
       taxi_type, source_file, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id,
       fare_amount
FROM staged_trips
