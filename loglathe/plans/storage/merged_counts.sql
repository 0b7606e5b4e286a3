SELECT log_date, bucket, level, count(DISTINCT (file_id, line_no)) AS n,
       count(DISTINCT shipped_at::DATE) AS n_loads, max(shipped_at::DATE) AS last_load
FROM timed
WHERE has_match AND ms IS NOT NULL
GROUP BY ALL
