-- uses: clean_trips
WITH totals AS (
    SELECT month, pu_location_id AS location_id, count(*) AS trip_count, (100 * sum(total_amount))::HUGEINT AS cents
    FROM clean_trips
    GROUP BY ALL
), growth AS (
    SELECT t.*, sign(t.cents - p.cents) * ((20000 * abs(t.cents - p.cents) + p.cents) // (2 * p.cents)) AS points
    FROM totals AS t ASOF LEFT JOIN totals AS p ON t.location_id = p.location_id AND t.month > p.month
)
SELECT month, location_id, borough, zone, trip_count, (cents * 0.01)::DECIMAL(20, 2) AS revenue,
       (points * 0.01)::DECIMAL(20, 2) AS revenue_growth_pct,
       (rank() OVER (PARTITION BY month ORDER BY points DESC NULLS LAST))::INTEGER AS growth_rank_in_month
FROM growth LEFT JOIN zone_lookup ON locationid = location_id
