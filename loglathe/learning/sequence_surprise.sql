WITH steps AS MATERIALIZED (
    SELECT file_id, line_no, lag(line_no) OVER turn AS previous_line_no,
           level || ' ' || logger AS b, lag(level || ' ' || logger) OVER turn AS a,
           log_date = (SELECT max(log_date) FROM log_lines) AS is_test
    FROM entries
    WINDOW turn AS (PARTITION BY file_id, thread ORDER BY line_no)
    QUALIFY previous_line_no IS NOT NULL
)
SELECT file_id, line_no, previous_line_no,
       ln((count(*) FILTER (NOT is_test) OVER (PARTITION BY a)
           + (SELECT count(DISTINCT e) FROM (SELECT unnest([a, b]) AS e FROM steps WHERE NOT is_test))
           + 1)
          / (count(*) FILTER (NOT is_test) OVER (PARTITION BY a, b) + 1)) AS surprise
FROM steps
QUALIFY is_test
