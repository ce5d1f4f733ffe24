-- uses: year_trips
SELECT taxi_type, count(*) AS trips, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM year_trips
GROUP BY taxi_type
