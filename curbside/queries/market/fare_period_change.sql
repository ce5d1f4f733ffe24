-- uses: monthly_market
SELECT taxi_type, min(month) AS first_month, max(month) AS last_month,
       arg_min(avg_fare, month) AS first_avg_fare, arg_max(avg_fare, month) AS last_avg_fare,
       100 * (last_avg_fare / first_avg_fare - 1) AS fare_change_pct,
       arg_max(cbd_share_pct, month) - arg_min(cbd_share_pct, month) AS cbd_change_points
FROM monthly_market
GROUP BY taxi_type
