-- uses: judged_trips
SELECT taxi_type, date_trunc('month', pickup_datetime)::DATE AS month, count(*) AS total_trips,
       count(*) FILTER (is_valid_trip) AS clean_trips, total_trips - clean_trips AS rejected_trips,
       (20000 * rejected_trips + total_trips) // (2 * total_trips) / 100 AS rejection_rate_pct
FROM judged_trips
GROUP BY taxi_type, month
