-- uses: judged_trips, rejected_trips
SELECT taxi_type, source_file, outcome, count(*) AS row_count
FROM (
    SELECT taxi_type, source_file, if(is_valid_trip, 'accepted', 'rejected') AS outcome FROM judged_trips
    UNION ALL
    SELECT taxi_type, source_file, unnest(rejection_reasons) FROM rejected_trips
)
GROUP BY ALL
