SELECT file_id, line_no, service, host, ts, thread, level, logger, message FROM entries
