WITH minutes AS (SELECT service, level, date_trunc('minute', ts) AS t FROM entries),
series AS (
    SELECT service, t, count(level) AS n
    FROM (SELECT service, unnest((SELECT generate_series(min(t), max(t), INTERVAL 1 MINUTE)
                                  FROM minutes)) AS t
          FROM (SELECT DISTINCT service FROM minutes WHERE level = 'ERROR'))
    LEFT JOIN (SELECT * FROM minutes WHERE level = 'ERROR') USING (service, t)
    GROUP BY service, t
),
lagged AS (SELECT *, unnest(range(6))::INT AS lag_minutes FROM series)
SELECT x.service AS leader, same_minute.service AS follower, lag_minutes,
       nullif(corr(x.n, y.n), 'NaN') AS correlation
FROM lagged x
JOIN series same_minute ON same_minute.t = x.t AND same_minute.service <> x.service
LEFT JOIN series y ON y.service = same_minute.service AND y.t = x.t + to_minutes(lag_minutes)
GROUP BY ALL
