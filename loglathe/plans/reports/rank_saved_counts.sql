SELECT save_id, rank() OVER (PARTITION BY save_id ORDER BY n DESC) AS place, n, bucket,
       printf('%02d:%02d', second // 60, second % 60) AS interval_start
FROM (
    SELECT save_id, split(line, chr(9)) AS fields, fields[1]::BIGINT AS bucket,
           fields[2]::BIGINT AS n, (bucket * interval_s % 3600 + 3600) % 3600 AS second
    FROM saved_counts
    WHERE kind = 'errors' AND interval_s > 0 AND regexp_full_match(line, '-?\d{1,9}\t\d{1,10}')
)
