SELECT array_to_string(parts[1:depth], '.') AS prefix, depth::INT AS depth, count(*) AS n,
       count(*) FILTER (depth = len(parts)) AS n_own, count(*) FILTER (level = 'WARN') AS n_warn,
       count(*) FILTER (level = 'ERROR') AS n_error, sum(strlen(line))::BIGINT AS n_bytes
FROM (SELECT level, line, split(logger, '.') AS parts,
             unnest(generate_series(1, len(parts))) AS depth
      FROM entries)
GROUP BY ALL
