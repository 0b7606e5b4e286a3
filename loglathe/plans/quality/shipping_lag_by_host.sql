SELECT host, count(*) AS n, count(*) FILTER (lag_ms < 0) AS n_ahead,
       min(lag_ms) FILTER (100 * place >= 50 * total) AS p50_ms,
       min(lag_ms) FILTER (100 * place >= 99 * total) AS p99_ms, max(lag_ms) AS max_ms
FROM (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY lag_ms) AS place,
           count(*) OVER (PARTITION BY host) AS total
    FROM (SELECT host, floor((epoch_us(shipped_at) - epoch_us(ts)) / 1000)::BIGINT AS lag_ms
          FROM entries)
)
GROUP BY host
