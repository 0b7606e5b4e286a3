WITH files AS (
    SELECT file_id, file_id > min(file_id) OVER (PARTITION BY content) AS is_copy
    FROM (SELECT file_id, list((line_no, line) ORDER BY line_no) AS content FROM lines GROUP BY file_id)
)
SELECT level, count(*) AS n_reported, count(*) - count(DISTINCT (file_id, line_no)) AS n_resent,
       count(DISTINCT (file_id, line_no)) FILTER (is_copy) AS n_recopied,
       count(DISTINCT (file_id, line_no)) FILTER (NOT is_copy) AS n_logged
FROM untimed JOIN files USING (file_id)
GROUP BY level
