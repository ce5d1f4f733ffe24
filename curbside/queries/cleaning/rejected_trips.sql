-- uses: judged_trips
SELECT taxi_type, source_file, pickup_datetime, pu_location_id, do_location_id, fare_amount, trip_distance,
       trip_duration_minutes, passenger_count,
       list_where(
           ['invalid_fare', 'invalid_distance', 'invalid_passenger_count', 'invalid_duration',
            'unknown_zone', 'invalid_pickup_year'],
           [NOT is_valid_fare, NOT is_valid_distance, NOT is_valid_passenger_count, NOT is_valid_duration,
            NOT is_known_zone, NOT is_valid_pickup_year]
       ) AS rejection_reasons
FROM judged_trips
WHERE NOT is_valid_trip
