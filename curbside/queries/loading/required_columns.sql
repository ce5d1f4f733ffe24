-- The columns that each fleet's files must have, as the files spell them.
SELECT taxi_type,
       own || ['VendorID', 'passenger_count', 'trip_distance', 'RatecodeID', 'store_and_fwd_flag',
               'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
               'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge',
               'cbd_congestion_fee'] AS required
FROM (VALUES
    ('yellow', ['tpep_pickup_datetime', 'tpep_dropoff_datetime', 'Airport_fee']),
    ('green', ['lpep_pickup_datetime', 'lpep_dropoff_datetime', 'ehail_fee', 'trip_type'])
) AS fleets (taxi_type, own)
