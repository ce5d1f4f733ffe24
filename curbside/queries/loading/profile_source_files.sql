-- uses: trip_files, source_trips
SELECT taxi_type, source_file, coalesce(n, 0) AS row_count, len(file_columns)::INTEGER AS column_count,
       [c.col_name FOR c IN file_columns] AS column_names, [c.col_type FOR c IN file_columns] AS column_types
FROM trip_files
LEFT JOIN (SELECT taxi_type, source_file, count(*) AS n FROM source_trips GROUP BY ALL)
    USING (taxi_type, source_file)
