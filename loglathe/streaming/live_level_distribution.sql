SELECT bucket, level, label AS interval_start, count(*) AS n
FROM timed
WHERE has_match AND ms IS NOT NULL
GROUP BY ALL
