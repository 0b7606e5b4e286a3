SELECT l.file_id, l.line_no, min(abs(l.line_no - hit.line_no))::INT AS distance, l.line
FROM lines l
JOIN errors hit ON hit.file_id = l.file_id AND abs(l.line_no - hit.line_no) <= 3
WHERE hit.has_match
GROUP BY ALL
