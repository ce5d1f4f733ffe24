-- uses: clean_trips, rejected_trips, agg_daily_zone, agg_hourly_demand, dq_summary, dq_rejection_reasons
SELECT table_name, row_count, trips::BIGINT AS trips, revenue::DECIMAL(20, 2) AS revenue
FROM (
    SELECT 'fact_trips', count(*), count(*), coalesce(sum(total_amount), 0) FROM clean_trips
    UNION ALL SELECT 'rejected_trips', count(*), count(*), NULL FROM rejected_trips
    UNION ALL SELECT 'dim_zone', count(*), NULL, NULL FROM zone_lookup
    UNION ALL SELECT 'dim_date', 365, NULL, NULL
    UNION ALL SELECT 'agg_daily_zone', count(*), coalesce(sum(trip_count), 0), coalesce(sum(total_revenue), 0)
              FROM agg_daily_zone
    UNION ALL SELECT 'agg_hourly_demand', count(*), coalesce(sum(trip_count), 0), NULL FROM agg_hourly_demand
    UNION ALL SELECT 'dq_summary', count(*), coalesce(sum(total_trips), 0), NULL FROM dq_summary
    UNION ALL SELECT 'dq_rejection_reasons', count(*), coalesce(sum(trip_count), 0), NULL
              FROM dq_rejection_reasons
) AS totals (table_name, row_count, trips, revenue)
