SELECT service, level, count(*) AS n, max(message_length) FILTER (has_match) AS max_length
FROM untimed
GROUP BY ALL
