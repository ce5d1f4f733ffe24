-- uses: clean_trips
WITH in_year_files AS (
    SELECT * FROM clean_trips WHERE regexp_full_match(file_month, '2025-(0[1-9]|1[0-2])')
)
SELECT trip_id, taxi_type, source_file, pickup_datetime, cutoff,
       (epoch_us(cutoff) - epoch_us(pickup_datetime)) / 6e7 AS minutes_behind, total_amount
FROM (
    SELECT *, (SELECT max(e.pickup_datetime) FROM in_year_files AS e WHERE e.file_month < t.file_month) AS cutoff
    FROM in_year_files AS t
)
WHERE pickup_datetime <= cutoff
