SELECT service, date_trunc('minute', ts) - to_minutes(back) AS window_start, count(*) AS n,
       count(*) FILTER (level = 'ERROR') AS n_errors,
       count(*) FILTER (level = 'ERROR' AND has_match) AS n_matching_errors,
       n_errors / n AS error_share
FROM (SELECT service, ts, level, has_match, unnest(range(5)) AS back FROM entries)
GROUP BY service, window_start
