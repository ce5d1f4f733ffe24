-- uses: clean_trips
-- The clean trips of the reporting year.
SELECT * FROM clean_trips WHERE year(pickup_date) = 2025
