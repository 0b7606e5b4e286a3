WITH saved AS (
    SELECT DISTINCT *, (service, host, log_date, kind, interval_s) AS report
    FROM saved_counts WHERE interval_s > 0 AND kind IN ('levels', 'errors')
),
runs AS (
    SELECT *, lag(save_id) OVER (PARTITION BY report ORDER BY save_id) AS previous_save_id
    FROM (SELECT DISTINCT * EXCLUDE (line) FROM saved)
),
counts AS (
    SELECT report, save_id AS run, split(line, chr(9)) AS fields, fields[1]::BIGINT AS bucket,
           if(kind = 'levels', fields[2], 'ERROR') AS level, fields[-1]::BIGINT AS amount
    FROM saved
    WHERE regexp_full_match(line, if(
        kind = 'levels', '-?\d{1,9}\t(INFO|ERROR|WARN|DEBUG)\t\d{1,10}', '-?\d{1,9}\t\d{1,10}'))
)
SELECT service, host, log_date, kind, interval_s, save_id, previous_save_id, bucket, level,
       (sum(amount) FILTER (run = previous_save_id))::BIGINT AS n_before,
       (sum(amount) FILTER (run = save_id))::BIGINT AS n
FROM runs JOIN counts USING (report)
WHERE previous_save_id IS NOT NULL
GROUP BY ALL
HAVING n IS DISTINCT FROM n_before
