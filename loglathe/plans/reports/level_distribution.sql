SELECT label AS interval_start, level, count(*) AS n
FROM timed
WHERE has_match AND ms IS NOT NULL
GROUP BY bucket, label, level
