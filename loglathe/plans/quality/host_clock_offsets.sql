SELECT host, n, median(quick_ms) OVER () - quick_ms AS offset_ms
FROM (
    SELECT host, count(*) AS n, list(lag_ms ORDER BY lag_ms)[(n + 9) // 10] AS quick_ms
    FROM (SELECT host, floor((epoch_us(shipped_at) - epoch_us(ts)) / 1000)::BIGINT AS lag_ms
          FROM entries WHERE host IS NOT NULL)
    GROUP BY host
)
