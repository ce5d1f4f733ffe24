-- uses: trip_files
SELECT taxi_type, source_file, split_part(source_file[:-9], '_', -1) AS file_month,
       (row_number() OVER (PARTITION BY taxi_type ORDER BY source_file))::INTEGER AS load_order,
       file_month = '2025-07' AS is_selected
FROM trip_files
