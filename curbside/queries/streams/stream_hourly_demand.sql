-- uses: agg_hourly_demand
SELECT pickup_date + to_hours(pickup_hour) AS window_start, taxi_type, location_id, borough, trip_count, avg_fare
FROM agg_hourly_demand
