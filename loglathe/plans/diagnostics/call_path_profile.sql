WITH RECURSIVE ends AS (
    SELECT regexp_extract(message, '^end req=(\w+) status=\d', 1) AS id, epoch_ms(min(ts)) AS stop
    FROM entries GROUP BY ALL
),
requests AS MATERIALIZED (
    SELECT id, nullif(parent, 'none') AS parent, service, epoch_ms(ts) AS start_ms,
           CASE WHEN stop >= start_ms THEN stop END AS end_ms
    FROM (
        SELECT *, unnest(regexp_extract(message, '^begin req=(\w+) parent=(\w+)', ['id', 'parent']))
        FROM entries)
    LEFT JOIN ends USING (id)
    WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, file_id, line_no) = 1
),
paths AS (
    SELECT id, service, service AS call_path
    FROM requests WHERE parent IS NULL OR parent NOT IN (SELECT id FROM requests)
    UNION ALL
    SELECT r.id, r.service, call_path || if(r.service = p.service, '', ';' || r.service)
    FROM paths p JOIN requests r ON r.parent = p.id
),
calls AS (
    SELECT p.id, greatest(c.start_ms, p.start_ms) AS first_ms, least(c.end_ms, p.end_ms) AS last_ms,
           max(last_ms) OVER (PARTITION BY p.id ORDER BY first_ms
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS busy_until
    FROM requests p JOIN requests c ON c.parent = p.id
    WHERE p.end_ms IS NOT NULL AND c.end_ms IS NOT NULL
),
waits AS (
    SELECT id, sum(greatest(0, last_ms - greatest(first_ms, busy_until))) AS waiting_ms
    FROM calls GROUP BY id
)
SELECT call_path, count(*) AS n, count(*) - count(end_ms) AS n_unfinished,
       coalesce(sum(end_ms - start_ms), 0)::BIGINT AS total_ms,
       coalesce(sum(end_ms - start_ms - coalesce(waiting_ms, 0)), 0)::BIGINT AS self_ms
FROM requests JOIN paths USING (id) LEFT JOIN waits USING (id)
GROUP BY call_path
