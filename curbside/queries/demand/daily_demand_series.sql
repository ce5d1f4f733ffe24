-- uses: year_trips
SELECT pickup_date, count(*) AS trips FROM year_trips WHERE taxi_type = 'yellow' GROUP BY ALL
