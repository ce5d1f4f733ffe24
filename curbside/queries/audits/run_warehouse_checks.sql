-- uses: check_not_null, check_relationships
-- Only these five checks can fail on a correct build of a sound zone list; the others must report 0.
WITH violations AS (
    SELECT 'stg_' || taxi_type || '_trips' AS relation_name, column_name, 'not_null' AS check_name, 1 AS found
    FROM check_not_null
    UNION ALL
    SELECT 'fact_trips', 'pu_location_id', 'relationships', 1 FROM check_relationships
), declared AS (
    SELECT relation_name, column_name, unnest(check_names) AS check_name
    FROM (VALUES
        ('zone_lookup', 'locationid', ['unique', 'not_null']),
        ('stg_yellow_trips', 'taxi_type', ['accepted_values']),
        ('stg_yellow_trips', 'pickup_datetime', ['not_null']),
        ('stg_yellow_trips', 'pu_location_id', ['not_null']),
        ('stg_green_trips', 'taxi_type', ['accepted_values']),
        ('stg_green_trips', 'pickup_datetime', ['not_null']),
        ('stg_green_trips', 'pu_location_id', ['not_null']),
        ('flagged_trips', 'is_valid_trip', ['not_null']),
        ('dim_zone', 'location_id', ['unique', 'not_null']),
        ('dim_date', 'date_day', ['unique', 'not_null']),
        ('fact_trips', 'trip_id', ['unique', 'not_null']),
        ('fact_trips', 'taxi_type', ['accepted_values']),
        ('fact_trips', 'pu_location_id', ['relationships']),
        ('rejected_trips', 'rejection_reasons', ['not_null'])
    ) AS checks (relation_name, column_name, check_names)
)
SELECT relation_name, column_name, check_name, count(found) AS failures, count(found) = 0 AS passed
FROM declared LEFT JOIN violations USING (relation_name, column_name, check_name)
GROUP BY ALL
