WITH kept AS (SELECT * FROM errors WHERE has_match AND ms IS NOT NULL)
SELECT bucket, n, file_id, line_no, service, log_date, message
FROM kept
JOIN (SELECT bucket, count(*) AS n FROM kept GROUP BY bucket ORDER BY n DESC, bucket LIMIT 10)
    USING (bucket)
