SELECT file_id, owner AS line_no, max(level) AS level, max(position) AS last_line_no,
       count(*) AS n_lines, string_agg(coalesce(line, ''), chr(10) ORDER BY position) AS record_text
FROM (
    SELECT file_id, line_no AS position, line, level,
           max(line_no) FILTER (level IS NOT NULL)
               OVER (PARTITION BY file_id ORDER BY line_no) AS owner
    FROM lines LEFT JOIN (SELECT file_id, line_no, level FROM entries) USING (file_id, line_no)
)
WHERE owner IS NOT NULL
GROUP BY file_id, owner
