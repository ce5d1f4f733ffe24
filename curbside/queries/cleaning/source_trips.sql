-- Both fleets' source rows under the common column names.
SELECT 'yellow' AS taxi_type, vendorid AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, passenger_count, trip_distance, ratecodeid AS rate_code_id,
       store_and_fwd_flag, pulocationid AS pu_location_id, dolocationid AS do_location_id,
       payment_type::DOUBLE AS payment_type, NULL::DOUBLE AS trip_type, fare_amount, extra, mta_tax,
       tip_amount, tolls_amount, NULL::DOUBLE AS ehail_fee, improvement_surcharge, congestion_surcharge,
       airport_fee, cbd_congestion_fee, total_amount, source_file
FROM yellow_trips
UNION ALL
SELECT 'green', vendorid, lpep_pickup_datetime, lpep_dropoff_datetime, passenger_count, trip_distance,
       ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, trip_type, fare_amount,
       extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, congestion_surcharge,
       NULL, cbd_congestion_fee, total_amount, source_file
FROM green_trips
