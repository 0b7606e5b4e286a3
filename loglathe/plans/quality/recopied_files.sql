SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_id, n_lines
FROM (
    SELECT file_id, list((line_no, line) ORDER BY line_no) AS content, count(*) AS n_lines
    FROM lines GROUP BY file_id
)
QUALIFY original_id < file_id
