SELECT service, log_date, level, count(*) AS n, count(*) FILTER (has_match) AS n_matching,
       n_matching / n AS match_share, max(message_length) FILTER (has_match) AS max_length
FROM untimed
GROUP BY CUBE (service, log_date, level)
HAVING n > 0
