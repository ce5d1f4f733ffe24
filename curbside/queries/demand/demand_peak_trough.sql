-- uses: year_trips
SELECT first(pickup_hour ORDER BY trips DESC, pickup_hour) AS peak_hour, max(trips) AS peak_trips,
       first(pickup_hour ORDER BY trips, pickup_hour) AS trough_hour, min(trips) AS trough_trips
FROM (SELECT pickup_hour, count(*) AS trips FROM year_trips WHERE taxi_type = 'yellow' GROUP BY ALL)
HAVING count(*) > 0
