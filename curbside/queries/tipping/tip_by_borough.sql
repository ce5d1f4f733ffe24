-- uses: year_trips, tip_cube
SELECT borough, trips, zero_tip_trips, 100 * zero_tip_trips / trips AS zero_tip_pct, avg_tip_pct
FROM (
    SELECT borough, count(*) AS trips, count(*) FILTER (tip_amount = 0) AS zero_tip_trips
    FROM year_trips JOIN zone_lookup ON locationid = pu_location_id
    WHERE taxi_type = 'yellow' AND payment_type = 1
    GROUP BY borough
)
JOIN (
    SELECT borough, weighted_avg(coalesce(c.avg_tip_pct, 0), c.trips) AS avg_tip_pct
    FROM tip_cube AS c
    WHERE taxi_type = 'yellow'
    GROUP BY borough
) USING (borough)
