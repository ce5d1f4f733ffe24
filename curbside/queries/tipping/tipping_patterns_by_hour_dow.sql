-- uses: year_trips
-- Means are doubles here. Cutting them to ten places first keeps exact halves exact.
SELECT taxi_type, day_of_week, pickup_hour, trip_count,
       round(mean::DECIMAL(30, 10), 2)::DOUBLE AS avg_tip_pct,
       round((avg(mean) OVER fleet)::DECIMAL(30, 10), 2)::DOUBLE AS taxi_type_avg_tip_pct,
       round((mean - avg(mean) OVER fleet)::DECIMAL(30, 10), 2)::DOUBLE AS tip_pct_vs_avg,
       (rank() OVER (fleet ORDER BY mean DESC NULLS FIRST))::INTEGER AS tip_rank_within_taxi_type
FROM (
    SELECT taxi_type, dayofweek(pickup_date)::INTEGER AS day_of_week, pickup_hour, count(*) AS trip_count,
           (100 * sum(tip_pct))::BIGINT / (100 * count(tip_pct)) AS mean
    FROM year_trips
    WHERE payment_type = 1
    GROUP BY ALL
)
WINDOW fleet AS (PARTITION BY taxi_type)
