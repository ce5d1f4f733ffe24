-- uses: clean_trips, staged_trips
SELECT t.trip_id, t.taxi_type, t.pickup_date, t.fare_amount, t.total_amount, count(*) AS reversal_rows
FROM clean_trips AS t
JOIN staged_trips AS r
    USING (taxi_type, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, trip_distance)
WHERE t.vendor_id IS NOT DISTINCT FROM r.vendor_id AND t.fare_amount + r.fare_amount = 0
GROUP BY ALL
