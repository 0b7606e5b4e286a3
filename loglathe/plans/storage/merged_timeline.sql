SELECT row_number() OVER (ORDER BY ts, file_id, line_no) AS seq, file_id, line_no, ts, service, line
FROM entries
