SELECT file_id, line_no, service, host, log_date, ts, thread, level, logger, message FROM entries
