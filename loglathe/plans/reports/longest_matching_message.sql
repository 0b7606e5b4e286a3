SELECT level, max(message_length) AS max_length FROM untimed WHERE has_match GROUP BY level
