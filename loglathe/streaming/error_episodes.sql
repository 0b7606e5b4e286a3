WITH flagged AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY host ORDER BY ts) + INTERVAL 30 SECOND, true)
                  AS opens
    FROM entries WHERE level = 'ERROR' AND host IS NOT NULL
)
SELECT host, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n,
       count(*) FILTER (has_match) AS n_matching
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY ts) AS episode FROM flagged)
GROUP BY host, episode
