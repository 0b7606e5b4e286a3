WITH RECURSIVE found AS (SELECT DISTINCT file_id, line_no, unnest(instances) AS instance FROM errors),
links AS MATERIALIZED (
    SELECT DISTINCT a.instance AS a, b.instance AS b FROM found a JOIN found b USING (file_id, line_no)
),
reached AS (
    SELECT a AS instance, a AS origin FROM links GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = instance WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT instance, min(origin) AS group_id FROM reached GROUP BY instance)
