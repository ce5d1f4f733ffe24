-- uses: tip_time_cuts
SELECT axis, bucket, max(tip_pct) FILTER (taxi_type = 'yellow') AS yellow_tip_pct,
       max(tip_pct) FILTER (taxi_type = 'green') AS green_tip_pct
FROM tip_time_cuts
GROUP BY ALL
