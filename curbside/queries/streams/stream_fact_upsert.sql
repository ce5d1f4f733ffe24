-- uses: clean_trips
SELECT trip_id, taxi_type, pickup_datetime, pu_location_id, do_location_id, passenger_count, payment_type,
       fare_amount, tip_amount, tip_pct, total_amount
FROM clean_trips
