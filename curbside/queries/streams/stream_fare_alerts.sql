-- uses: rated_trips
SELECT trip_id, taxi_type, pickup_datetime, pu_location_id, fare_amount, trip_distance, ratio AS fare_per_mile,
       (ratio - mean) / deviation AS zscore
FROM rated_trips
JOIN (
    SELECT taxi_type, avg(ratio) AS mean, stddev_samp(ratio) AS deviation
    FROM rated_trips
    WHERE pickup_date < DATE '2025-11-01'
    GROUP BY taxi_type
    HAVING min(ratio) < max(ratio)
) USING (taxi_type)
WHERE pickup_date >= DATE '2025-11-01' AND abs(zscore) > 3
