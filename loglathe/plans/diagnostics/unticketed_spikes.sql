WITH minutes AS (
    SELECT service, date_trunc('minute', ts) AS minute_start, count(*) AS n
    FROM entries WHERE level = 'ERROR' GROUP BY ALL
),
baselines AS (
    SELECT m.service, m.minute_start, m.n, coalesce(sum(b.n), 0) AS total,
           60 * coalesce(sum(b.n * b.n), 0) - total * total AS spread
    FROM minutes m LEFT JOIN minutes b
        ON b.service = m.service AND b.minute_start < m.minute_start
        AND b.minute_start >= m.minute_start - INTERVAL 60 MINUTE
    GROUP BY m.service, m.minute_start, m.n
)
SELECT service, minute_start, n, total / 60 AS baseline_mean, sqrt(spread) / 60 AS baseline_sd
FROM baselines
WHERE n >= 5 AND 60 * n - total > 3 * sqrt(spread) AND NOT EXISTS (
    SELECT * FROM incidents
    WHERE incidents.service = baselines.service
        AND minute_start >= started_at - INTERVAL 10 MINUTE
        AND (ended_at IS NULL OR minute_start < ended_at + INTERVAL 10 MINUTE))
