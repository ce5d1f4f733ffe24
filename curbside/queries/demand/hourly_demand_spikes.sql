-- uses: year_trips
WITH counts AS (
    SELECT pu_location_id AS location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS found
    FROM year_trips
    GROUP BY ALL
), hours AS (
    SELECT location_id, hour_start, coalesce(found, 0) AS trips
    FROM (
        SELECT location_id,
               unnest(range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 HOUR)) AS hour_start
        FROM (SELECT DISTINCT location_id FROM counts)
    )
    LEFT JOIN counts USING (location_id, hour_start)
), compared AS (
    SELECT *, count(*) OVER peers AS n, sum(trips) OVER peers AS total, sum(trips * trips) OVER peers AS squares,
           stddev_samp(trips) OVER peers AS deviation
    FROM hours
    WINDOW peers AS (PARTITION BY location_id, dayofweek(hour_start), hour(hour_start))
)
SELECT location_id, hour_start::DATE AS pickup_date, hour(hour_start)::INTEGER AS pickup_hour, trips,
       total / n AS usual_trips, (trips - usual_trips) / deviation AS zscore
FROM compared
WHERE (n * trips - total) * (n * trips - total) * (n - 1) > 9 * n * (n * squares - total * total)
