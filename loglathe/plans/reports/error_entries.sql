SELECT file_id, line_no, service, host, time_text, message, has_match FROM errors
