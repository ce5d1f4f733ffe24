-- uses: tip_time_cuts
SELECT taxi_type,
       first(bucket ORDER BY round(tip_pct, 10), bucket) FILTER (axis = 'hour') AS lowest_tip_hour,
       min(tip_pct) FILTER (axis = 'hour') AS lowest_tip_pct,
       first(bucket ORDER BY round(tip_pct, 10) DESC, bucket) FILTER (axis = 'hour') AS highest_tip_hour,
       max(tip_pct) FILTER (axis = 'hour') AS highest_tip_pct,
       arg_min(tip_pct, bucket) FILTER (axis = 'month') AS first_month_tip_pct,
       arg_max(tip_pct, bucket) FILTER (axis = 'month') AS last_month_tip_pct
FROM tip_time_cuts
GROUP BY taxi_type
