-- uses: tip_cube
SELECT taxi_type, sum(c.trips)::BIGINT AS trips, weighted_avg(coalesce(c.avg_tip_pct, 0), c.trips) AS avg_tip_pct
FROM tip_cube AS c
GROUP BY taxi_type
