WITH intervals AS (
    SELECT service, time_bucket(INTERVAL 2 SECOND, ts) AS start, count(*) AS n
    FROM entries WHERE level = 'ERROR' AND has_match GROUP BY ALL
),
flagged AS (
    SELECT *, start - INTERVAL 2 SECOND
        IS DISTINCT FROM lag(start) OVER (PARTITION BY service ORDER BY start) AS opens
    FROM intervals
)
SELECT service, min(start) AS burst_start, max(start) + INTERVAL 2 SECOND AS burst_end,
       sum(n)::BIGINT AS n, max(n) AS peak_n, first(start ORDER BY n DESC, start) AS peak_start
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY service ORDER BY start) AS burst FROM flagged)
GROUP BY service, burst
