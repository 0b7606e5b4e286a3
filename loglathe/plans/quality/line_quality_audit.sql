SELECT service, log_date,
       CASE WHEN line IS NULL THEN 'missing'
            WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN e.level IS NOT NULL THEN 'entry'
            WHEN regexp_matches(line, '^(\t|Caused by:|[\w.$]+(Exception|Error)(:|\z))') THEN 'stack'
            WHEN u.level IS NOT NULL THEN 'loose'
            ELSE 'other' END AS line_class,
       count(*) AS n_rows, count(DISTINCT (file_id, line_no)) AS n_lines
FROM log_lines
LEFT JOIN (SELECT file_id, line_no, level FROM entries) e USING (file_id, line_no)
LEFT JOIN (SELECT DISTINCT file_id, line_no, level FROM untimed) u USING (file_id, line_no)
GROUP BY ALL
