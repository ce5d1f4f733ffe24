-- uses: trip_files, required_columns
SELECT taxi_type, source_file,
       list_sort([name FOR name IN required IF NOT list_contains(present, name)]) AS missing_columns,
       list_sort([name FOR name IN present IF NOT list_contains(required, name)]) AS extra_columns,
       list_has_all(present, required) AS passed
FROM (SELECT *, coalesce(list_distinct([c.col_name FOR c IN file_columns]), []) AS present FROM trip_files)
JOIN required_columns USING (taxi_type)
