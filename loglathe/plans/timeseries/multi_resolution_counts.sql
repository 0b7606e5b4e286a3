SELECT *, n / sum(n) OVER (PARTITION BY interval_s, bucket) AS level_share
FROM (
    SELECT interval_s, ms // (1000 * interval_s) AS bucket, level, count(*) AS n
    FROM (SELECT ms, level, unnest([2, 60, 600, 3600]) AS interval_s
          FROM timed WHERE has_match AND ms IS NOT NULL)
    GROUP BY ALL
)
