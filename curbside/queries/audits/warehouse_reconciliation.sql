-- uses: judged_trips, clean_trips
WITH received AS (
    SELECT taxi_type, source_file, count(*) AS raw_rows, count(*) FILTER (is_valid_trip) AS valid_rows,
           coalesce(sum(total_amount), 0) AS raw_sum,
           coalesce(sum(total_amount) FILTER (is_valid_trip), 0) AS valid_sum
    FROM judged_trips
    GROUP BY ALL
), kept AS (
    SELECT taxi_type, source_file, count(*) AS kept_rows, sum(total_amount) AS kept_sum
    FROM clean_trips
    GROUP BY ALL
)
SELECT taxi_type, source_file, raw_rows, raw_rows - valid_rows AS rejected_rows,
       valid_rows - coalesce(kept_rows, 0) AS duplicate_rows, coalesce(kept_rows, 0) AS fact_rows,
       raw_sum::DECIMAL(20, 2) AS raw_amount, (raw_sum - valid_sum)::DECIMAL(20, 2) AS rejected_amount,
       (valid_sum - coalesce(kept_sum, 0))::DECIMAL(20, 2) AS duplicate_amount,
       coalesce(kept_sum, 0)::DECIMAL(20, 2) AS fact_amount
FROM received LEFT JOIN kept USING (taxi_type, source_file)
