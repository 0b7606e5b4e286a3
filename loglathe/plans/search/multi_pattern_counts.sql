-- Holds for regexes that mean the same to Java and to DuckDB.
WITH cells AS MATERIALIZED (
    SELECT pattern_id, regex, unnest(['INFO', 'ERROR', 'WARN', 'DEBUG']) AS level
    FROM search_patterns
    WHERE try(regexp_matches('', regex)) IS NOT NULL
)
SELECT pattern_id, level, count(*) FILTER (found) AS n,
       max(message_length) FILTER (found) AS max_length
FROM (SELECT *, regexp_matches(message, regex) AS found FROM cells LEFT JOIN untimed USING (level))
GROUP BY ALL
