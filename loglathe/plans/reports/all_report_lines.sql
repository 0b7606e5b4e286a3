SELECT 'level_distribution' AS report, concat_ws(chr(9), label, level, count(*)) AS report_line
FROM timed WHERE has_match AND ms IS NOT NULL GROUP BY bucket, label, level
UNION ALL
SELECT 'error_interval', concat_ws(chr(9), count(*), label)
FROM errors WHERE has_match AND ms IS NOT NULL GROUP BY bucket, label
UNION ALL
SELECT 'level_count', concat_ws(chr(9), level, count(*))
FROM untimed GROUP BY level
UNION ALL
SELECT 'longest_match', concat_ws(chr(9), level, max(message_length))
FROM untimed WHERE has_match GROUP BY level
