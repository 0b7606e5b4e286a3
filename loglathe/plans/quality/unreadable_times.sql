SELECT DISTINCT file_id, line_no,
       if(grammar = 'timed', 'level_distribution', 'error_interval') AS report, time_text
FROM parsed
WHERE grammar IN ('timed', 'errors') AND has_match AND ms IS NULL
