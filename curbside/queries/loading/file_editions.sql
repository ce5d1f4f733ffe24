-- uses: required_columns
-- Per republished file, its last accepted reissue and the number refused.
SELECT taxi_type, source_file,
       last(reissue_id ORDER BY arrived_at, reissue_id) FILTER (passed) AS reissue_id,
       count(*) FILTER (NOT passed) AS refused_reissues
FROM (
    SELECT *, list_has_all([c.col_name FOR c IN file_columns], required) IS TRUE AS passed
    FROM file_reissues JOIN required_columns USING (taxi_type)
)
GROUP BY ALL
