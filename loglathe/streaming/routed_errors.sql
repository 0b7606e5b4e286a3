-- Holds for regexes that mean the same to Java and to DuckDB.
SELECT DISTINCT pattern_id, file_id, line_no, service, message
FROM (
    SELECT *, unnest((SELECT list(search_patterns) FROM search_patterns
                      WHERE try(regexp_matches('', regex)) IS NOT NULL), recursive := true)
    FROM errors
)
WHERE regexp_matches(message, regex)
