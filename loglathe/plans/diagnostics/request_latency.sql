WITH begins AS (
    SELECT * FROM (
        SELECT *, unnest(regexp_extract(
            message, '^begin req=(\w+) parent=\w+ route=([^\s\v]+)', ['id', 'route']))
        FROM entries)
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, file_id, line_no) = 1
),
ends AS (
    SELECT * FROM (
        SELECT *, unnest(regexp_extract(message, '^end req=(\w+) status=(\d+)', ['id', 'status']))
        FROM entries)
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, file_id, line_no) = 1
),
requests AS (
    SELECT b.service, route, status,
           CASE WHEN e.ts >= b.ts THEN epoch_ms(e.ts) - epoch_ms(b.ts) END AS latency
    FROM begins b LEFT JOIN ends e USING (id)
)
SELECT service, route, count(*) AS n, count(*) - count(latency) AS n_unfinished,
       count(latency) FILTER (status LIKE '5%') AS n_failed,
       min(latency) FILTER (100 * place >= 50 * total) AS p50_ms,
       min(latency) FILTER (100 * place >= 99 * total) AS p99_ms
FROM (SELECT *, row_number() OVER (PARTITION BY service, route ORDER BY latency NULLS LAST) AS place,
             count(latency) OVER (PARTITION BY service, route) AS total
      FROM requests)
GROUP BY ALL
