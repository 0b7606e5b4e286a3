WITH RECURSIVE requests AS MATERIALIZED (
    SELECT request_id, parent FROM (
        SELECT *, unnest(regexp_extract(
            message, '^begin req=(\w+) parent=(\w+)', ['request_id', 'parent']))
        FROM entries)
    WHERE request_id <> ''
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ts, file_id, line_no) = 1
),
trees AS (
    SELECT request_id, request_id AS root_id, 0::BIGINT AS depth, parent <> 'none' AS orphaned
    FROM requests WHERE parent = 'none' OR parent NOT IN (SELECT request_id FROM requests)
    UNION ALL
    SELECT r.request_id, root_id, depth + 1, orphaned
    FROM trees t JOIN requests r ON r.parent = t.request_id AND r.parent <> 'none'
)
SELECT request_id, root_id, depth, tree_size, orphaned
FROM requests
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS tree_size FROM trees) USING (request_id)
