SELECT instance, count(*) AS n, count(*) FILTER (level = 'ERROR') AS n_errors,
       count(DISTINCT host) AS n_hosts, count(DISTINCT service) AS n_services,
       min(ts) AS first_ts, max(ts) AS last_ts,
       first(service ORDER BY ts, file_id, line_no) AS first_service
FROM (SELECT *, unnest(list_distinct(instances)) AS instance FROM entries)
GROUP BY instance
