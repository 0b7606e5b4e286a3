WITH RECURSIVE walk AS (
    SELECT DISTINCT file_id, line_no, level, instances, 0 AS instance_no, 0::BIGINT AS consumed,
           regexp_replace(message, '[\x{10000}-\x{10FFFF}]', '..', 'g') AS units
    FROM untimed WHERE has_match
    UNION ALL
    SELECT file_id, line_no, level, instances, instance_no + 1,
           consumed + strpos(units[consumed + 1:], instances[instance_no + 1]) - 1
               + length(instances[instance_no + 1]),
           units
    FROM walk WHERE instance_no < len(instances)
)
SELECT file_id, line_no, instance_no, level,
       (consumed - length(instances[instance_no]) + 1)::INT AS start_pos,
       instances[instance_no] AS instance
FROM walk WHERE instance_no > 0
