WITH dated AS (SELECT *, log_date = (SELECT max(log_date) FROM log_lines) AS is_latest FROM entries)
SELECT service, template, count(*) AS n, min(ts) AS first_ts,
       first(message ORDER BY ts, file_id, line_no) AS example
FROM dated ANTI JOIN (SELECT * FROM dated WHERE NOT is_latest) USING (service, template)
WHERE is_latest AND level IN ('WARN', 'ERROR')
GROUP BY ALL
