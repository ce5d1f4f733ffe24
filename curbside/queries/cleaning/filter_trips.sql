-- uses: year_trips
SELECT trip_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance,
       fare_amount, tip_amount, tip_pct, total_amount
FROM year_trips
WHERE taxi_type = 'yellow' AND payment_type = 1
