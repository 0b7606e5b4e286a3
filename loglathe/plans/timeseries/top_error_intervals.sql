SELECT service, log_date,
       (row_number() OVER (PARTITION BY service, log_date ORDER BY n DESC, bucket))::INT AS place,
       bucket, label AS interval_start, n
FROM (SELECT service, log_date, bucket, label, count(*) AS n
      FROM errors WHERE has_match AND ms IS NOT NULL GROUP BY ALL)
QUALIFY place <= 5
