WITH RECURSIVE busy AS MATERIALIZED (
    SELECT service, date_trunc('minute', ts) AS minute_start, count(*) AS n
    FROM entries WHERE level = 'ERROR' AND has_match GROUP BY ALL HAVING n >= 3
),
alerts AS (
    SELECT service, min(minute_start) AS minute_start FROM busy GROUP BY service
    UNION ALL
    SELECT b.service, min(b.minute_start)
    FROM alerts a JOIN busy b
        ON b.service = a.service AND b.minute_start >= a.minute_start + INTERVAL 10 MINUTE
    GROUP BY b.service
)
SELECT * FROM alerts JOIN busy USING (service, minute_start)
