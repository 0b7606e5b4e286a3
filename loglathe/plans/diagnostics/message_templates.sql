SELECT level, template, count(*) AS n, count(DISTINCT message) AS n_variants,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM entries
GROUP BY ALL
