-- The lines as each grammar reads them, shared by all statements.
-- Java's `.` and `\s` are spelled out, because DuckDB's regexes read them differently.
lines AS (SELECT DISTINCT * FROM log_lines),
captured AS NOT MATERIALIZED (
    SELECT 'timed' AS grammar, *, unnest(regexp_extract(
        line,
        replace('(.*) \[.*\] (INFO|ERROR|WARN|DEBUG).*- (.*)', '.', '[^\n\r\x{85}\x{2028}\x{2029}]'),
        ['time_text', 'level', 'message']))
    FROM log_lines
    UNION ALL BY NAME
    SELECT 'errors' AS grammar, *, unnest(regexp_extract(
        line,
        replace('(.*) \[.*\] (ERROR).*- (.*)', '.', '[^\n\r\x{85}\x{2028}\x{2029}]'),
        ['time_text', 'level', 'message']))
    FROM log_lines
    UNION ALL BY NAME
    SELECT 'untimed' AS grammar, *, unnest(regexp_extract(
        line,
        replace('(INFO|ERROR|WARN|DEBUG).*- (.*)', '.', '[^\n\r\x{85}\x{2028}\x{2029}]'),
        ['level', 'message']))
    FROM log_lines
    UNION ALL BY NAME
    SELECT 'strict' AS grammar, *, unnest(regexp_extract(
        line,
        '(?s)^((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}) \[(.*?)\] '
            || '(TRACE|DEBUG|INFO|WARN|ERROR) +([^\s\v]+) - (.*)$',
        ['time_text', 'thread', 'level', 'logger', 'message']))
    FROM lines
),
parsed AS NOT MATERIALIZED (
    SELECT
        *,
        regexp_extract_all(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}') AS instances,
        len(instances) > 0 AS has_match,
        length(regexp_replace(message, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS message_length,
        regexp_extract(time_text, '^[\s\v]*(\d+):(\d+):(\d+)\.(\d+)', ['h', 'm', 's', 'f']) AS hms,
        ((TRY_CAST(hms['h'] AS INT)::BIGINT * 60 + TRY_CAST(hms['m'] AS INT)) * 60
            + TRY_CAST(hms['s'] AS INT)) * 1000 + TRY_CAST(hms['f'] AS INT) AS ms,
        ms // 2000 AS bucket,
        printf('%02d:%02d', bucket * 2 // 60 % 60, bucket * 2 % 60) AS label
    FROM captured
    WHERE level <> ''
),
timed AS (SELECT * FROM parsed WHERE grammar = 'timed'),
errors AS (SELECT * FROM parsed WHERE grammar = 'errors'),
untimed AS (SELECT * FROM parsed WHERE grammar = 'untimed'),
entries AS (
    SELECT
        *,
        log_date::TIMESTAMP + to_milliseconds(ms) AS ts,
        regexp_replace(
            regexp_replace(message, '([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}', '<P>', 'g'),
            '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '<N>', 'g') AS template
    FROM parsed
    WHERE grammar = 'strict'
)
