SELECT service, time_bucket(INTERVAL 2 SECOND, ts) AS interval_start, level,
       count(*) AS n, count(DISTINCT host) AS n_hosts
FROM entries
WHERE has_match AND level <> 'TRACE'
GROUP BY ALL
