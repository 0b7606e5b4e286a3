SELECT level,
       (row_number() OVER (PARTITION BY level ORDER BY message_length DESC, file_id, line_no))::INT
           AS place,
       file_id, line_no, message_length, message
FROM (SELECT DISTINCT level, file_id, line_no, message_length, message FROM untimed WHERE has_match)
QUALIFY place <= 10
