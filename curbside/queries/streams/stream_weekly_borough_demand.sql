-- uses: clean_trips
SELECT borough, last_date, count(*) AS trip_count, count(*) / 7 AS avg_daily_trips
FROM (
    SELECT borough, pickup_date + unnest(range(7))::INTEGER AS last_date
    FROM clean_trips JOIN zone_lookup ON locationid = pu_location_id
)
GROUP BY ALL
