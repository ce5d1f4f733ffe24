-- uses: staged_trips
-- All staged columns with the metrics, the flags and the file's month. The tip percentage is rounded
-- in whole cents, because DuckDB divides decimals as doubles.
SELECT *,
       (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 6e7 AS trip_duration_minutes,
       CASE WHEN fare_amount > 0 THEN
           (sign(tip_amount) * ((20000 * abs(100 * tip_amount)::BIGINT + (100 * fare_amount)::BIGINT)
                                // (200 * fare_amount)::BIGINT) * 0.01)::DECIMAL(17, 2)
       END AS tip_pct,
       cbd_congestion_fee > 0 AS is_cbd_trip,
       (fare_amount > 0 AND total_amount > 0) IS TRUE AS is_valid_fare,
       (trip_distance > 0 AND trip_distance < 100) IS TRUE AS is_valid_distance,
       (passenger_count BETWEEN 1 AND 6) IS TRUE AS is_valid_passenger_count,
       (trip_duration_minutes > 0 AND trip_duration_minutes < 480) IS TRUE AS is_valid_duration,
       (pu_location_id IN (264, 265) OR do_location_id IN (264, 265)) IS FALSE AS is_known_zone,
       (year(pickup_datetime) BETWEEN 2024 AND 2026) IS TRUE AS is_valid_pickup_year,
       is_valid_fare AND is_valid_distance AND is_valid_passenger_count AND is_valid_duration
           AND is_known_zone AND is_valid_pickup_year AS is_valid_trip,
       split_part(regexp_replace(source_file, '\.parquet$', ''), '_', -1) AS file_month
FROM staged_trips
