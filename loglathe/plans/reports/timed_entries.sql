SELECT file_id, line_no, time_text, level, message, ms, bucket, label AS interval_start FROM timed
