-- uses: judged_trips
SELECT taxi_type, count(*) AS total_trips, count(*) FILTER (is_valid_trip) AS clean_trips,
       total_trips - clean_trips AS rejected_trips,
       round_even(1000 * rejected_trips / total_trips, 0) / 10 AS rejection_rate_pct
FROM judged_trips
WHERE year(pickup_datetime) = 2025
GROUP BY taxi_type
