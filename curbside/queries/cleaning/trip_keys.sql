-- uses: keyed_trips
SELECT trip_id, taxi_type, source_file, pickup_datetime, count(*) AS source_rows
FROM keyed_trips
GROUP BY ALL
