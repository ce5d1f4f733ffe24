-- uses: file_editions, staged_trips
WITH first_edition AS (
    SELECT taxi_type, source_file, count(*) AS n, sum(tip_amount) AS tips FROM staged_trips GROUP BY ALL
), later_edition AS (
    SELECT taxi_type, reissue_id, count(*) AS n, sum(try_cast(tip_amount::VARCHAR AS DECIMAL(10, 2))) AS tips
    FROM (
        SELECT 'yellow' AS taxi_type, reissue_id, tip_amount FROM yellow_reissues
        UNION ALL
        SELECT 'green', reissue_id, tip_amount FROM green_reissues
    )
    GROUP BY ALL
)
SELECT taxi_type, source_file, reissue_id, coalesce(refused_reissues, 0) AS refused_reissues,
       coalesce(f.n, 0) AS rows_before, coalesce(if(reissue_id IS NULL, f.n, l.n), 0) AS rows_after,
       coalesce(if(reissue_id IS NULL, f.tips, l.tips), 0)::DECIMAL(20, 2) AS tip_total
FROM (SELECT * FROM first_edition FULL JOIN file_editions USING (taxi_type, source_file)) AS f
LEFT JOIN later_edition AS l USING (taxi_type, reissue_id)
