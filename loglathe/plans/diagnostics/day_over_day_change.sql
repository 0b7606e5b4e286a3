WITH days AS (SELECT service, logger, level, log_date, count(*) AS n FROM entries GROUP BY ALL)
SELECT service, logger, level, log_date, coalesce(today.n, 0) AS n, coalesce(before.n, 0) AS n_before,
       (coalesce(today.n, 0) - before.n) / before.n AS growth
FROM days today
FULL JOIN (SELECT * REPLACE (log_date + 1 AS log_date) FROM days) before
    USING (service, logger, level, log_date)
WHERE log_date > (SELECT min(log_date) FROM log_lines)
    AND log_date <= (SELECT max(log_date) FROM log_lines)
