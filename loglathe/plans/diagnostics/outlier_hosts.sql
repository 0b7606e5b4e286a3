SELECT *, CASE WHEN peer_share NOT IN (0, 1)
               THEN (n_errors - n * peer_share) / sqrt(n * peer_share * (1 - peer_share))
          END AS z_score
FROM (
    SELECT *, (sum(n_errors) OVER fleet - n_errors) / nullif(sum(n) OVER fleet - n, 0) AS peer_share
    FROM (SELECT service, host, count(*) AS n, count(*) FILTER (level = 'ERROR') AS n_errors
          FROM entries WHERE host IS NOT NULL GROUP BY ALL)
    WINDOW fleet AS (PARTITION BY service)
)
