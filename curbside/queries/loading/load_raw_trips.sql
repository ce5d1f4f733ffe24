-- uses: check_source_schema, source_trips
SELECT f.taxi_type, f.source_file, if(f.passed, 'loaded', 'refused') AS status,
       count(t.source_file) AS stored_rows,
       count(t.source_file) FILTER (t.fare_amount IS NULL OR isnan(t.fare_amount)) AS null_fare_rows,
       min(t.pickup_datetime) AS first_pickup, max(t.pickup_datetime) AS last_pickup
FROM check_source_schema AS f
LEFT JOIN source_trips AS t ON f.passed AND t.taxi_type = f.taxi_type AND t.source_file = f.source_file
GROUP BY ALL
