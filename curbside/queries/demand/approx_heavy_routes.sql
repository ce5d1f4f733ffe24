-- uses: year_trips
SELECT taxi_type, pu_location_id, do_location_id, count(*) AS estimated_trips,
       (sum(count(*)) OVER (PARTITION BY taxi_type))::BIGINT AS fleet_trips
FROM year_trips
GROUP BY taxi_type, pu_location_id, do_location_id
QUALIFY 500 * estimated_trips >= fleet_trips
