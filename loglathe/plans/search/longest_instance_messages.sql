SELECT level, instance_length, count(*) AS n,
       min(message_length) AS min_length, max(message_length) AS max_length
FROM (SELECT *, list_max([length(instance) FOR instance IN instances]) AS instance_length
      FROM untimed WHERE has_match)
GROUP BY level, instance_length
QUALIFY instance_length = max(instance_length) OVER (PARTITION BY level)
