SELECT coalesce(t.level, 'none') AS timed_level, coalesce(u.level, 'none') AS untimed_level,
       e.level IS NOT NULL AS error_hit, count(*) AS n, count(DISTINCT file_id) AS n_files
FROM log_lines
LEFT JOIN (SELECT DISTINCT file_id, line_no, level FROM timed) t USING (file_id, line_no)
LEFT JOIN (SELECT DISTINCT file_id, line_no, level FROM untimed) u USING (file_id, line_no)
LEFT JOIN (SELECT DISTINCT file_id, line_no, level FROM errors) e USING (file_id, line_no)
GROUP BY ALL
