-- uses: fare_training_set
WITH vocabulary AS (
    SELECT list(DISTINCT taxi_type ORDER BY taxi_type) AS fleets,
           list(DISTINCT pu_borough ORDER BY pu_borough) AS origins,
           list(DISTINCT do_borough ORDER BY do_borough) AS destinations,
           list(DISTINCT is_cbd_trip ORDER BY is_cbd_trip NULLS LAST) AS flags
    FROM fare_training_set
    WHERE split = 'train'
)
SELECT trip_id, split, list_concat(
    [pickup_hour, day_of_week, month, trip_distance::DOUBLE, trip_duration_minutes, passenger_count],
    [(value = taxi_type)::DOUBLE FOR value IN fleets],
    [(value = pu_borough)::DOUBLE FOR value IN origins],
    [(value = do_borough)::DOUBLE FOR value IN destinations],
    [(value IS NOT DISTINCT FROM is_cbd_trip)::DOUBLE FOR value IN flags]
) AS features
FROM fare_training_set, vocabulary
