SELECT file_id, line_no, level, message, message_length FROM untimed
