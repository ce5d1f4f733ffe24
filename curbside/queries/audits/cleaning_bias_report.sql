-- uses: judged_trips
WITH admitted AS (
    SELECT *
    FROM (
        SELECT *, unnest(['none', 'invalid_fare', 'invalid_distance', 'invalid_passenger_count',
                          'invalid_duration', 'unknown_zone', 'all']) AS waived
        FROM judged_trips
        WHERE year(pickup_datetime) = 2025
    )
    WHERE waived = 'all'
       OR (is_valid_fare OR waived = 'invalid_fare')
      AND (is_valid_distance OR waived = 'invalid_distance')
      AND (is_valid_passenger_count OR waived = 'invalid_passenger_count')
      AND (is_valid_duration OR waived = 'invalid_duration')
      AND (is_known_zone OR waived = 'unknown_zone')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY waived, taxi_type, source_file, pickup_datetime, dropoff_datetime, pu_location_id,
                     do_location_id, vendor_id, fare_amount, trip_distance
        ORDER BY tip_amount DESC NULLS FIRST, total_amount DESC NULLS FIRST, passenger_count DESC NULLS FIRST,
                 payment_type DESC NULLS FIRST, extra DESC NULLS FIRST, mta_tax DESC NULLS FIRST,
                 tolls_amount DESC NULLS FIRST, improvement_surcharge DESC NULLS FIRST,
                 congestion_surcharge DESC NULLS FIRST, airport_fee DESC NULLS FIRST,
                 cbd_congestion_fee DESC NULLS FIRST
    )
)
SELECT waived, taxi_type, count(*) AS trips, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS revenue,
       avg(total_amount)::DOUBLE AS avg_fare, avg(trip_distance)::DOUBLE AS avg_distance,
       100 * count(*) FILTER (is_cbd_trip) / count(*) AS cbd_share_pct,
       100 * count(*) FILTER (payment_type = 1) / count(*) AS card_share_pct,
       (avg(tip_pct) FILTER (payment_type = 1))::DOUBLE AS card_tip_pct
FROM admitted
GROUP BY waived, taxi_type
