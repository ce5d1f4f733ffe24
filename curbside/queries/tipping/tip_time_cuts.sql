-- uses: tip_cube
-- Each fleet's weighted mean tip percentage along the three time axes.
SELECT taxi_type, axis, bucket, weighted_avg(coalesce(avg_tip_pct, 0), trips) AS tip_pct
FROM (
    SELECT *, unnest(['hour', 'weekday', 'month']) AS axis,
           unnest([pickup_hour, day_of_week, month(month)::INTEGER]) AS bucket
    FROM tip_cube
)
GROUP BY ALL
