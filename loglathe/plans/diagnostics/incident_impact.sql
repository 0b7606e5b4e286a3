SELECT incident_id, count(ts) AS n, count(*) FILTER (level = 'ERROR') AS n_errors,
       count(*) FILTER (level = 'ERROR' AND has_match) AS n_matching_errors,
       count(DISTINCT host) FILTER (level = 'ERROR') AS n_hosts,
       min(ts) FILTER (level = 'ERROR') AS first_error_ts
FROM incidents i LEFT JOIN entries e
    ON e.service = i.service AND ts >= started_at AND ts < coalesce(ended_at, 'infinity')
GROUP BY incident_id
