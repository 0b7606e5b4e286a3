SELECT *, epoch_ms(coalesce(resumed_at, (SELECT max(ts) FROM entries))) - epoch_ms(silent_from)
              AS silent_ms
FROM (SELECT host, ts AS silent_from, lead(ts) OVER (PARTITION BY host ORDER BY ts) AS resumed_at
      FROM (SELECT DISTINCT host, ts FROM entries WHERE host IS NOT NULL))
WHERE silent_ms > 1800000
