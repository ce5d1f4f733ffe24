-- uses: backfill_runs, backfilled_trips
SELECT run_month, status, raw_rows,
       count(trip_id) FILTER (is_stored AND t.built_in = run_month) AS appended_trips,
       count(trip_id) FILTER (is_stored AND t.built_in <= run_month) AS fact_rows,
       count(trip_id) - fact_rows AS skipped_trips,
       max(pickup_datetime) FILTER (is_stored AND t.built_in <= run_month) AS latest_pickup
FROM backfill_runs LEFT JOIN backfilled_trips AS t ON file_month <= run_month
GROUP BY run_month, status, raw_rows
