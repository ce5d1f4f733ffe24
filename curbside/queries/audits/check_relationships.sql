-- uses: clean_trips
SELECT trip_id, taxi_type, pickup_date, pu_location_id, total_amount
FROM clean_trips ANTI JOIN zone_lookup ON locationid = pu_location_id
