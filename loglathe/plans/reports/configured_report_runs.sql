-- Holds for regexes that mean the same to Java and to DuckDB.
WITH runs AS MATERIALIZED (
    SELECT
        *,
        TRY_CAST(time_interval AS BIGINT) AS width,
        coalesce(
            report IN ('level_distribution', 'error_interval', 'level_count', 'longest_match')
            AND input_path <> '' AND output_path <> ''
            AND (report = 'level_count' OR try(regexp_matches('', regex)) IS NOT NULL)
            AND (report IN ('level_count', 'longest_match')
                OR temp_path <> '' AND regexp_full_match(time_interval, '\d{1,9}') AND width > 1),
            false) AS accepted
    FROM report_settings
),
candidates AS MATERIALIZED (
    SELECT run_id, report, regex, width, level, message, message_length, ms
    FROM runs JOIN parsed
        ON grammar = CASE report WHEN 'level_distribution' THEN 'timed'
                                 WHEN 'error_interval' THEN 'errors' ELSE 'untimed' END
    WHERE accepted AND input_path IN ('/logs', '/logs/' || service)
),
kept AS (
    SELECT * FROM candidates
    WHERE CASE WHEN report = 'level_count' THEN true ELSE regexp_matches(message, regex) END
),
intervals AS (
    SELECT run_id, report, level, ms // (1000 * width) * width AS start_s,
           printf('%02d:%02d', start_s // 60 % 60, start_s % 60) AS label
    FROM kept
    WHERE report IN ('level_distribution', 'error_interval') AND ms IS NOT NULL
)
SELECT run_id, accepted, NULL::VARCHAR AS report_line FROM runs WHERE NOT accepted
UNION ALL
SELECT run_id, true, CASE report WHEN 'error_interval' THEN concat_ws(chr(9), count(*), label)
                                 ELSE concat_ws(chr(9), label, level, count(*)) END
FROM intervals GROUP BY run_id, report, start_s, label, level
UNION ALL
SELECT run_id, true, concat_ws(chr(9), level, if(report = 'level_count', count(*), max(message_length)))
FROM kept WHERE report IN ('level_count', 'longest_match') GROUP BY run_id, report, level
