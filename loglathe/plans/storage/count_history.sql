WITH latest AS (
    SELECT DISTINCT * FROM saved_counts
    WHERE kind = 'levels'
    QUALIFY save_id = max(save_id) OVER (PARTITION BY service, host, log_date)
)
SELECT service, log_date, hour(ts) AS hour_no, level, count(*) AS n, 'fresh' AS origin
FROM entries
WHERE has_match AND level <> 'TRACE'
GROUP BY ALL
UNION ALL
SELECT service, log_date, split(line, chr(9))[1]::BIGINT * interval_s // 3600,
       split(line, chr(9))[2], sum(split(line, chr(9))[3]::BIGINT)::BIGINT, 'saved'
FROM latest ANTI JOIN log_lines USING (service, log_date)
WHERE interval_s > 0 AND regexp_full_match(line, '\d{1,9}\t(INFO|ERROR|WARN|DEBUG)\t\d{1,10}')
GROUP BY ALL
