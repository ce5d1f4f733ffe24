-- uses: daily_demand_series
SELECT d.pickup_date, if(d.pickup_date < DATE '2025-11-01', 'train', 'test') AS split, d.trips,
       (isodow(d.pickup_date) - 1)::INTEGER AS day_of_week, month(d.pickup_date)::INTEGER AS month,
       max(e.trips) FILTER (e.pickup_date = d.pickup_date - 1) AS lag_1,
       max(e.trips) FILTER (e.pickup_date = d.pickup_date - 7) AS lag_7,
       avg(e.trips) FILTER (e.pickup_date >= d.pickup_date - 7) AS roll_mean_7, avg(e.trips) AS roll_mean_28
FROM daily_demand_series AS d
JOIN daily_demand_series AS e ON e.pickup_date BETWEEN d.pickup_date - 28 AND d.pickup_date - 1
GROUP BY d.pickup_date, d.trips
HAVING count(*) = 28
