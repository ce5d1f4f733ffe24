-- uses: judged_trips
-- The year's twelve runs, each with the first run from then on that both fleets have rows for.
SELECT *, min(run_month) FILTER (status = 'built') OVER (ORDER BY run_month DESC) AS built_in
FROM (
    SELECT run_month, if(count(DISTINCT taxi_type) = 2, 'built', 'missing_file') AS status,
           count(taxi_type) AS raw_rows
    FROM (SELECT format('2025-{:02d}', range) AS run_month FROM range(1, 13))
    LEFT JOIN judged_trips ON file_month = run_month
    GROUP BY run_month
)
