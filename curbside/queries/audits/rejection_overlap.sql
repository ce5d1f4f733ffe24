-- uses: rejected_trips
SELECT taxi_type, array_to_string(rejection_reasons, '+') AS reasons,
       len(rejection_reasons)::INTEGER AS reason_count, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY taxi_type) AS share_pct,
       coalesce(sum(fare_amount), 0)::DECIMAL(20, 2) AS fare_total
FROM rejected_trips
GROUP BY taxi_type, rejection_reasons
