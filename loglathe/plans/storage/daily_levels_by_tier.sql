SELECT service, log_date, level,
       if(log_date < (SELECT max(log_date) - 2 FROM log_lines), 'summary', 'raw') AS tier,
       count(*) AS n, max(message_length) FILTER (has_match) AS max_length
FROM untimed
GROUP BY service, log_date, level
