-- uses: keyed_trips
-- The winning copy of each trip, with all its columns and its place in the calendar.
SELECT *, pickup_datetime::DATE AS pickup_date, hour(pickup_datetime)::INTEGER AS pickup_hour,
       date_trunc('month', pickup_datetime)::DATE AS month
FROM keyed_trips
QUALIFY 1 = row_number() OVER (
    PARTITION BY trip_id
    ORDER BY tip_amount DESC NULLS FIRST, total_amount DESC NULLS FIRST, passenger_count DESC NULLS FIRST,
             payment_type DESC NULLS FIRST, extra DESC NULLS FIRST, mta_tax DESC NULLS FIRST,
             tolls_amount DESC NULLS FIRST, improvement_surcharge DESC NULLS FIRST,
             congestion_surcharge DESC NULLS FIRST, airport_fee DESC NULLS FIRST,
             cbd_congestion_fee DESC NULLS FIRST
)
