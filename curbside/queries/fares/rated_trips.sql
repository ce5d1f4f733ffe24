-- uses: clean_trips
-- The clean trips of at least half a mile, with their fare per mile.
SELECT *, (100 * fare_amount)::BIGINT / (100 * trip_distance)::BIGINT AS ratio
FROM clean_trips
WHERE trip_distance >= 0.5
