-- uses: staged_trips
SELECT taxi_type, column_name, bad_value, count(*) AS row_count
FROM (
    SELECT taxi_type, 'payment_type' AS column_name, payment_type::VARCHAR AS bad_value
    FROM staged_trips WHERE payment_type NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT taxi_type, 'store_and_fwd_flag', store_and_fwd_flag
    FROM staged_trips WHERE store_and_fwd_flag NOT IN ('Y', 'N')
)
GROUP BY ALL
