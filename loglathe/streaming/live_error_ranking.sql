SELECT (row_number() OVER (ORDER BY n DESC, bucket))::INT AS place, n, bucket, interval_start
FROM (SELECT bucket, label AS interval_start, count(*) AS n
      FROM errors WHERE has_match AND ms IS NOT NULL GROUP BY ALL)
QUALIFY place <= 20
