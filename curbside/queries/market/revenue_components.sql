-- uses: year_trips
SELECT month, taxi_type, count(*) AS trips, sum(total_amount)::DECIMAL(20, 2) AS revenue,
       sum(fare_amount)::DECIMAL(20, 2) AS fares, coalesce(sum(tip_amount), 0)::DECIMAL(20, 2) AS tips,
       coalesce(sum(tolls_amount), 0)::DECIMAL(20, 2) AS tolls,
       coalesce(sum(cbd_congestion_fee), 0)::DECIMAL(20, 2) AS cbd_fees,
       coalesce(sum(fees), 0)::DECIMAL(20, 2) AS other_fees,
       (revenue - fares - tips - tolls - cbd_fees - other_fees)::DECIMAL(20, 2) AS unexplained,
       count(*) FILTER (total_amount <> list_sum([fare_amount, tip_amount, tolls_amount, cbd_congestion_fee, fees]))
           AS mismatched_trips
FROM (
    SELECT *, list_sum([extra, mta_tax, improvement_surcharge, congestion_surcharge, airport_fee]) AS fees
    FROM year_trips
)
GROUP BY month, taxi_type
