-- uses: clean_trips
SELECT trip_id, taxi_type, pickup_date, pickup_hour,
       (SELECT borough FROM zone_lookup WHERE locationid = pu_location_id) AS pu_borough,
       (SELECT borough FROM zone_lookup WHERE locationid = do_location_id) AS do_borough,
       passenger_count, trip_distance, trip_duration_minutes, payment_type, fare_amount, tip_amount, tip_pct,
       is_cbd_trip, total_amount, (isodow(pickup_date) - 1)::INTEGER AS day_of_week,
       month(pickup_date)::INTEGER AS month
FROM clean_trips
