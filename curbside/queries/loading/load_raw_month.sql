-- uses: source_trips
SELECT taxi_type, vendor_id, pickup_datetime, dropoff_datetime,
       nullif(COLUMNS('passenger_count|trip_distance|rate_code_id')::VARCHAR, 'nan')::DOUBLE,
       nullif(store_and_fwd_flag, '') AS store_and_fwd_flag, pu_location_id, do_location_id,
       nullif(COLUMNS('payment_type|trip_type|extra|mta_tax|_amount|_fee|_surcharge')::VARCHAR, 'nan')::DOUBLE,
       source_file
FROM source_trips
WHERE regexp_matches(source_file, '(^|_)2025-03(\.parquet)?$')
