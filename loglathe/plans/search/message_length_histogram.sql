SELECT *, sum(n) OVER (PARTITION BY level, has_match ORDER BY bin_start)
              / sum(n) OVER (PARTITION BY level, has_match) AS share_so_far
FROM (SELECT level, has_match, message_length // 10 * 10 AS bin_start, count(*) AS n
      FROM untimed GROUP BY ALL)
