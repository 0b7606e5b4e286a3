SELECT service, minute_start, level,
       count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late
FROM (SELECT *, date_trunc('minute', ts) AS minute_start,
             shipped_at > minute_start + INTERVAL 11 MINUTE AS is_late
      FROM entries)
GROUP BY ALL
