-- uses: trip_features
SELECT trip_id, if(pickup_date < DATE '2025-11-01', 'train', 'test') AS split, pickup_date, pickup_hour,
       day_of_week, month, trip_distance, trip_duration_minutes, passenger_count, taxi_type, pu_borough,
       do_borough, is_cbd_trip, fare_amount
FROM trip_features
WHERE pu_borough IS NOT NULL AND do_borough IS NOT NULL AND fare_amount < 300
