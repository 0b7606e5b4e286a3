WITH events AS (
    SELECT *, unnest(regexp_extract(message, '^(begin|end) req=(\w+)', ['kind', 'request_id']))
    FROM entries
)
SELECT file_id, line_no, request_id, service, ts
FROM events b
WHERE kind = 'begin' AND NOT EXISTS (
    SELECT * FROM events e
    WHERE e.kind = 'end' AND e.request_id = b.request_id
        AND e.ts BETWEEN b.ts AND b.ts + INTERVAL 60 SECOND)
