-- uses: year_trips
SELECT *, (rank() OVER (PARTITION BY taxi_type ORDER BY trips DESC))::INTEGER AS trips_rank,
       (rank() OVER (PARTITION BY taxi_type ORDER BY avg_fare DESC))::INTEGER AS fare_rank
FROM (
    SELECT taxi_type, borough, count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue,
           (100 * revenue)::BIGINT / (100 * trips) AS avg_fare
    FROM year_trips LEFT JOIN zone_lookup ON locationid = pu_location_id
    GROUP BY taxi_type, borough
)
