WITH failed AS MATERIALIZED (
    SELECT * FROM (
        SELECT *, unnest(regexp_extract(message, '^begin req=(\w+) parent=(\w+)', ['id', 'parent']))
        FROM entries)
    WHERE id <> '' AND id IN (SELECT regexp_extract(message, '^end req=(\w+) status=5', 1) FROM entries)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts, file_id, line_no) = 1
)
SELECT service, count(*) AS n_failed, count(*) FILTER (NOT inherited) AS n_own,
       count(*) FILTER (inherited) AS n_inherited
FROM (SELECT *, id IN (SELECT parent FROM failed WHERE parent NOT IN ('none', id)) AS inherited
      FROM failed)
GROUP BY service
