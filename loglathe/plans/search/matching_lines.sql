SELECT file_id, line_no, level, line FROM untimed WHERE has_match
