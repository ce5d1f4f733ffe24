-- uses: year_trips
WITH days AS (
    SELECT taxi_type, pu_location_id AS location_id, pickup_date FROM year_trips
    UNION
    SELECT taxi_type, NULL, pickup_date FROM year_trips
)
SELECT taxi_type, location_id, unnest(range(first_day, last_day, INTERVAL 1 DAY))::DATE AS missing_date
FROM (SELECT taxi_type, location_id, min(pickup_date) AS first_day, max(pickup_date) AS last_day
      FROM days GROUP BY ALL)
EXCEPT
SELECT * FROM days
