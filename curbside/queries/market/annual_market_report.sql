-- uses: dq_period_totals, market_share, demand_peak_trough, fare_period_change
-- uses: tip_by_fleet, tip_extremes, tip_by_borough
SELECT (SELECT rejection_rate_pct FROM dq_period_totals WHERE taxi_type = 'yellow') AS yellow_rejection_rate_pct,
       (SELECT rejection_rate_pct FROM dq_period_totals WHERE taxi_type = 'green') AS green_rejection_rate_pct,
       (SELECT trips FROM market_share WHERE taxi_type = 'yellow') AS yellow_trip_count,
       (SELECT trips FROM market_share WHERE taxi_type = 'green') AS green_trip_count,
       (SELECT share_pct FROM market_share WHERE taxi_type = 'green') AS green_share_pct,
       (SELECT peak_hour FROM demand_peak_trough) AS peak_hour,
       (SELECT trough_hour FROM demand_peak_trough) AS trough_hour,
       (SELECT fare_change_pct FROM fare_period_change WHERE taxi_type = 'yellow') AS fare_change_pct,
       (SELECT cbd_change_points FROM fare_period_change WHERE taxi_type = 'yellow') AS cbd_change_points,
       (SELECT avg_tip_pct FROM tip_by_fleet WHERE taxi_type = 'yellow') AS yellow_avg_tip_pct,
       (SELECT avg_tip_pct FROM tip_by_fleet WHERE taxi_type = 'green') AS green_avg_tip_pct,
       (SELECT lowest_tip_hour FROM tip_extremes WHERE taxi_type = 'yellow') AS lowest_tip_hour,
       (SELECT highest_tip_hour FROM tip_extremes WHERE taxi_type = 'yellow') AS highest_tip_hour,
       (SELECT first(borough ORDER BY zero_tip_pct DESC, borough) FROM tip_by_borough) AS top_zero_tip_borough,
       (SELECT max(zero_tip_pct) FROM tip_by_borough) AS top_zero_tip_pct
