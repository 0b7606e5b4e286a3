SELECT file_id, min(line_no) AS first_line_no, max(line_no) AS last_line_no, level, logger, message,
       count(*) AS n, epoch_ms(max(ts)) - epoch_ms(min(ts)) AS span_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no)
        - row_number() OVER (PARTITION BY file_id, level, logger, message ORDER BY line_no) AS run
    FROM entries
)
GROUP BY file_id, level, logger, message, run
HAVING n >= 2
