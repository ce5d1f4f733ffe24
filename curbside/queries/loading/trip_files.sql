-- The listed Parquet files that lie directly in a fleet's folder.
SELECT split_part(file_path, '/', 1) AS taxi_type, split_part(file_path, '/', 2) AS source_file, file_columns
FROM source_files
WHERE regexp_full_match(file_path, '(yellow|green)/[^/]*\.parquet')
