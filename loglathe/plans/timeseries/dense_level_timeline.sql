SELECT *, (sum(n_error) OVER (ORDER BY bucket))::BIGINT AS errors_so_far
FROM (
    SELECT bucket,
           printf('%02d:%02d:%02d', bucket // 1800, bucket // 30 % 60, bucket % 30 * 2) AS clock,
           count(*) FILTER (level = 'DEBUG') AS n_debug, count(*) FILTER (level = 'INFO') AS n_info,
           count(*) FILTER (level = 'WARN') AS n_warn, count(*) FILTER (level = 'ERROR') AS n_error
    FROM range(43200) day(bucket)
    LEFT JOIN (SELECT bucket, level FROM timed WHERE has_match) USING (bucket)
    GROUP BY bucket
)
