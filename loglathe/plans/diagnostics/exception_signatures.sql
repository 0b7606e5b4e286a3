WITH traces AS (
    SELECT l.file_id, l.line_no, e.line_no AS owner, e.service, e.host, e.log_date,
           regexp_extract(l.line, '^(?:Caused by: )?([\w.$]+(?:Exception|Error))(?::|\z)', 1) AS class,
           regexp_extract(l.line, '^\tat ([^(]+)\(', 1) AS frame
    FROM lines l ASOF JOIN entries e ON l.file_id = e.file_id AND l.line_no >= e.line_no
    WHERE l.line_no <> e.line_no
),
roots AS (
    SELECT * FROM traces WHERE class <> ''
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, owner)
)
SELECT service, class AS root_class, top_frame, count(*) AS n, count(DISTINCT host) AS n_hosts,
       min(log_date) AS first_date
FROM (
    SELECT r.file_id, r.owner, r.service, r.host, r.log_date, r.class,
           coalesce(arg_min(t.frame, t.line_no), '') AS top_frame
    FROM roots r LEFT JOIN traces t
        ON t.file_id = r.file_id AND t.owner = r.owner AND t.line_no > r.line_no AND t.frame <> ''
    GROUP BY ALL
)
GROUP BY ALL
