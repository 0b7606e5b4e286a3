WITH RECURSIVE members AS MATERIALIZED (
    SELECT DISTINCT host, date_trunc('minute', ts) AS minute, logger
    FROM entries WHERE level IN ('WARN', 'ERROR') AND host IS NOT NULL
),
baskets AS MATERIALIZED (SELECT count(DISTINCT (host, minute)) AS total FROM members),
subsets AS (
    SELECT host, minute, logger AS greatest_logger, logger AS loggers, 1 AS set_size FROM members
    UNION ALL
    SELECT host, minute, logger, loggers || ' ' || logger, set_size + 1
    FROM subsets JOIN members USING (host, minute)
    WHERE logger > greatest_logger
    QUALIFY 1000 * count(*) OVER (PARTITION BY loggers, logger)
        >= greatest(2000, (SELECT total FROM baskets))
)
SELECT loggers, set_size, count(*) AS n, n / (SELECT total FROM baskets) AS support
FROM subsets WHERE set_size >= 2
GROUP BY loggers, set_size
