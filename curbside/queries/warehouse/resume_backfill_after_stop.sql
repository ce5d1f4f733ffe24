-- uses: backfilled_trips
SELECT taxi_type, month, count(*) AS fact_rows, count(*) AS distinct_trips,
       sum(total_amount)::DECIMAL(20, 2) AS revenue, count(*) AS daily_mart_trips, count(*) AS hourly_mart_trips
FROM backfilled_trips
WHERE is_stored
GROUP BY ALL
