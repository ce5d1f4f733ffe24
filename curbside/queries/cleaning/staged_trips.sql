-- uses: source_trips
-- Amounts go through text, so that they round from their shortest spelling.
SELECT * REPLACE (
    try_cast(round_even(passenger_count, 0) AS INTEGER) AS passenger_count,
    try_cast(round_even(rate_code_id, 0) AS INTEGER) AS rate_code_id,
    try_cast(round_even(payment_type, 0) AS INTEGER) AS payment_type,
    nullif(store_and_fwd_flag, '') AS store_and_fwd_flag,
    try_cast(trip_distance::VARCHAR AS DECIMAL(10, 2)) AS trip_distance,
    try_cast(trip_type::VARCHAR AS DECIMAL(10, 2)) AS trip_type,
    try_cast(fare_amount::VARCHAR AS DECIMAL(10, 2)) AS fare_amount,
    try_cast(extra::VARCHAR AS DECIMAL(10, 2)) AS extra,
    try_cast(mta_tax::VARCHAR AS DECIMAL(10, 2)) AS mta_tax,
    try_cast(tip_amount::VARCHAR AS DECIMAL(10, 2)) AS tip_amount,
    try_cast(tolls_amount::VARCHAR AS DECIMAL(10, 2)) AS tolls_amount,
    try_cast(ehail_fee::VARCHAR AS DECIMAL(10, 2)) AS ehail_fee,
    try_cast(improvement_surcharge::VARCHAR AS DECIMAL(10, 2)) AS improvement_surcharge,
    try_cast(congestion_surcharge::VARCHAR AS DECIMAL(10, 2)) AS congestion_surcharge,
    try_cast(airport_fee::VARCHAR AS DECIMAL(10, 2)) AS airport_fee,
    try_cast(cbd_congestion_fee::VARCHAR AS DECIMAL(10, 2)) AS cbd_congestion_fee,
    try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)) AS total_amount
)
FROM source_trips
