-- Holds for regexes that mean the same to Java and to DuckDB.
WITH rules AS MATERIALIZED (
    SELECT pattern_id, regex, unnest([1, 3, 10]) AS threshold
    FROM search_patterns WHERE try(regexp_matches('', regex)) IS NOT NULL
),
alarms AS MATERIALIZED (
    SELECT pattern_id, threshold, service, date_trunc('minute', ts) AS minute_start
    FROM rules JOIN entries ON level = 'ERROR' AND regexp_matches(message, regex)
    GROUP BY ALL HAVING count(*) >= threshold
),
judged AS MATERIALIZED (
    SELECT alarms.*, incident_id, (epoch_us(minute_start) - epoch_us(started_at)) / 1e6 + 60 AS delay
    FROM alarms LEFT JOIN incidents
        ON incidents.service = alarms.service AND started_at <= minute_start
        AND minute_start < coalesce(ended_at, started_at + INTERVAL 1 HOUR)
)
SELECT pattern_id, threshold, coalesce(n_alarms, 0) AS n_alarms, coalesce(n_false, 0) AS n_false,
       count(incident_id) AS n_detected,
       (SELECT count(*) FROM incidents) - count(incident_id) AS n_missed, avg(delay) AS mean_delay_s
FROM rules
LEFT JOIN (
    SELECT pattern_id, threshold, count(DISTINCT (service, minute_start)) AS n_alarms,
           count(*) - count(incident_id) AS n_false
    FROM judged GROUP BY ALL) USING (pattern_id, threshold)
LEFT JOIN (
    SELECT pattern_id, threshold, incident_id, min(delay) AS delay
    FROM judged GROUP BY ALL) USING (pattern_id, threshold)
GROUP BY 1, 2, 3, 4
