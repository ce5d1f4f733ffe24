-- uses: year_trips
SELECT *
FROM (
    SELECT dayofweek(pickup_date)::INTEGER AS day_of_week, strftime(pickup_date, '%a') AS day_name,
           format('h{:02d}', pickup_hour) AS hour_name, count(*) AS trips
    FROM year_trips
    WHERE taxi_type = 'yellow'
    GROUP BY ALL
)
PIVOT (max(trips) FOR hour_name IN (
    'h00', 'h01', 'h02', 'h03', 'h04', 'h05', 'h06', 'h07', 'h08', 'h09', 'h10', 'h11',
    'h12', 'h13', 'h14', 'h15', 'h16', 'h17', 'h18', 'h19', 'h20', 'h21', 'h22', 'h23'
))
