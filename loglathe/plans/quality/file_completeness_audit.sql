WITH files AS (
    SELECT *
    FROM (SELECT file_id, arg_max(line_count, revision)
                     FILTER (file_state = 'closed' AND line_count IS NOT NULL) AS expected
          FROM file_notices GROUP BY file_id)
    FULL JOIN (SELECT file_id, count(DISTINCT line_no) AS received, count(*) AS n_rows,
                      max(line_no) AS last_line_no
               FROM log_lines GROUP BY file_id) USING (file_id)
),
absent AS (
    SELECT file_id, line_no, line_no - row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS run
    FROM (SELECT file_id, unnest(generate_series(1, greatest(expected, last_line_no))) AS line_no
          FROM files)
    ANTI JOIN log_lines USING (file_id, line_no)
),
ranges AS (
    SELECT file_id, sum(n)::BIGINT AS missing, list(low || '-' || high ORDER BY low) AS gaps
    FROM (SELECT file_id, min(line_no) AS low, max(line_no) AS high, count(*) AS n
          FROM absent GROUP BY file_id, run)
    GROUP BY file_id
)
SELECT file_id, expected, coalesce(received, 0) AS received,
       coalesce(n_rows - received, 0) AS resent, coalesce(missing, 0) AS missing,
       coalesce(gaps, []) AS gaps
FROM files LEFT JOIN ranges USING (file_id)
