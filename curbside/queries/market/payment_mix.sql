-- uses: year_trips
SELECT payment_type,
       MAP {1: 'Credit card', 2: 'Cash', 3: 'No charge', 4: 'Dispute', 5: 'Unknown'}[payment_type] AS payment_label,
       max(share_pct) FILTER (taxi_type = 'yellow') AS yellow_share_pct,
       max(share_pct) FILTER (taxi_type = 'green') AS green_share_pct
FROM (
    SELECT taxi_type, payment_type,
           round_even(1000 * count(*) / sum(count(*)) OVER (PARTITION BY taxi_type), 0) / 10 AS share_pct
    FROM year_trips
    GROUP BY taxi_type, payment_type
)
GROUP BY payment_type
