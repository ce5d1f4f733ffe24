-- uses: backfill_runs, clean_trips
-- The trips in the year's files. One is stored if it is later than every trip of the earlier builds.
WITH loaded AS (
    SELECT clean_trips.*, built_in FROM clean_trips JOIN backfill_runs ON file_month = run_month
), cutoffs AS (
    SELECT built_in,
           max(max(pickup_datetime)) OVER (ORDER BY built_in ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS cutoff
    FROM loaded
    GROUP BY built_in
)
SELECT loaded.*, built_in IS NOT NULL AND (pickup_datetime <= cutoff) IS NOT TRUE AS is_stored
FROM loaded LEFT JOIN cutoffs USING (built_in)
