-- uses: rated_trips
SELECT trip_id, taxi_type, pickup_date, pu_location_id, fare_amount, trip_distance,
       ((20000 * fare_amount)::BIGINT + (100 * trip_distance)::BIGINT) // (200 * trip_distance)::BIGINT / 100
           AS fare_per_mile,
       round((ratio - mean) / deviation, 2) AS fare_per_mile_zscore
FROM rated_trips
JOIN (
    SELECT taxi_type, avg(ratio) AS mean, stddev_samp(ratio) AS deviation
    FROM rated_trips
    GROUP BY taxi_type
    HAVING min(ratio) < max(ratio)
) USING (taxi_type)
WHERE abs(ratio - mean) > 3 * deviation
