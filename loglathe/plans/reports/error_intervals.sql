SELECT count(*) AS n, label AS interval_start
FROM errors
WHERE has_match AND ms IS NOT NULL
GROUP BY bucket, label
