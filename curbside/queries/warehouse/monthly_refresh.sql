-- uses: judged_trips, clean_trips
WITH run AS (
    SELECT count(DISTINCT taxi_type) = 2 AS succeeds FROM judged_trips WHERE file_month = '2025-12'
), loaded AS (
    SELECT *, file_month < '2025-12' AS is_old
    FROM judged_trips
    WHERE is_old OR (file_month = '2025-12' AND (SELECT succeeds FROM run))
), stored AS (
    SELECT *, file_month < '2025-12' AS is_old
    FROM clean_trips
    WHERE is_old OR (
        file_month = '2025-12' AND (SELECT succeeds FROM run)
        AND pickup_datetime > ALL (SELECT pickup_datetime FROM clean_trips WHERE file_month < '2025-12')
    )
), failures AS (
    SELECT taxi_type, is_old, flag
    FROM loaded UNPIVOT (passes FOR flag IN (is_valid_fare, is_valid_distance, is_valid_passenger_count,
                                             is_valid_duration, is_known_zone, is_valid_pickup_year))
    WHERE NOT passes
)
SELECT table_name, rows_before, rows_after, trips::BIGINT AS trips_after, revenue::DECIMAL(20, 2) AS revenue_after
FROM (
    SELECT 'fact_trips', count(*) FILTER (is_old), count(*), count(*), coalesce(sum(total_amount), 0) FROM stored
    UNION ALL
    SELECT 'rejected_trips', count(*) FILTER (is_old), count(*), count(*), NULL FROM loaded WHERE NOT is_valid_trip
    UNION ALL
    SELECT 'dim_zone', count(*), count(*), NULL, NULL FROM zone_lookup
    UNION ALL
    SELECT 'dim_date', 365, 365, NULL, NULL
    UNION ALL
    SELECT 'agg_daily_zone', count(DISTINCT grain) FILTER (is_old), count(DISTINCT grain), count(*),
           coalesce(sum(total_amount), 0)
    FROM (SELECT *, (pickup_date, taxi_type, pu_location_id) AS grain FROM stored)
    UNION ALL
    SELECT 'agg_hourly_demand', count(DISTINCT grain) FILTER (is_old), count(DISTINCT grain), count(*), NULL
    FROM (SELECT *, (pickup_date, pickup_hour, taxi_type, pu_location_id) AS grain FROM stored)
    UNION ALL
    SELECT 'dq_summary', count(DISTINCT grain) FILTER (is_old), count(DISTINCT grain), count(*), NULL
    FROM (SELECT *, (taxi_type, date_trunc('month', pickup_datetime)) AS grain FROM loaded)
    UNION ALL
    SELECT 'dq_rejection_reasons', count(DISTINCT grain) FILTER (is_old), count(DISTINCT grain), count(*), NULL
    FROM (SELECT *, (taxi_type, flag) AS grain FROM failures)
) AS totals (table_name, rows_before, rows_after, trips, revenue)
