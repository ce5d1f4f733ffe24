-- uses: year_trips
WITH trips AS (
    SELECT *, total_amount - coalesce(cbd_congestion_fee, 0) AS ex_fee,
           month = min(month) OVER (PARTITION BY taxi_type) AS in_base
    FROM year_trips
), priced AS (
    SELECT *, avg(total_amount) FILTER (in_base) OVER (PARTITION BY taxi_type) AS base_fare,
           avg(total_amount) FILTER (in_base) OVER route AS base_price,
           avg(ex_fee) FILTER (in_base) OVER route AS base_ex_fee
    FROM trips
    WINDOW route AS (PARTITION BY taxi_type, pu_location_id, do_location_id)
)
SELECT taxi_type, month, count(*) AS trips, count(base_price) AS matched_trips,
       100 * avg(total_amount) / any_value(base_fare) AS fare_index,
       100 * sum(total_amount) FILTER (base_price IS NOT NULL) / sum(base_price) AS price_index,
       100 * fare_index / price_index AS mix_index,
       CASE WHEN sum(base_ex_fee) > 1e-9
            THEN 100 * sum(ex_fee) FILTER (base_price IS NOT NULL) / sum(base_ex_fee) END AS ex_fee_price_index
FROM priced
GROUP BY taxi_type, month
