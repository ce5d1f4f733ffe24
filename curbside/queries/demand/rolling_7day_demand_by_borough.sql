-- uses: clean_trips
SELECT pickup_date, borough, count(*) AS trip_count,
       (20 * sum(count(*)) OVER week + count(*) OVER week) // (2 * count(*) OVER week) / 10
           AS rolling_7day_avg_trips,
       count(*) - avg(count(*)) OVER week AS deviation_from_rolling_avg
FROM clean_trips JOIN zone_lookup ON locationid = pu_location_id
GROUP BY pickup_date, borough
WINDOW week AS (PARTITION BY borough ORDER BY pickup_date ROWS 6 PRECEDING)
