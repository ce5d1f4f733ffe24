-- uses: monthly_market
SELECT month, trips, cbd_trips, cbd_share_pct,
       cbd_share_pct - lag(cbd_share_pct) OVER (ORDER BY month) AS change_points
FROM monthly_market
WHERE taxi_type = 'yellow'
