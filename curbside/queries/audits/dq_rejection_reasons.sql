-- uses: rejected_trips
SELECT taxi_type, rejection_reason, count(*) AS trip_count
FROM rejected_trips, unnest(rejection_reasons) AS reasons (rejection_reason)
GROUP BY ALL
