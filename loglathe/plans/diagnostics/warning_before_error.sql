SELECT e.file_id, e.line_no, e.host, e.ts, w.logger AS warn_logger, w.message AS warn_message,
       epoch_ms(e.ts) - epoch_ms(w.ts) AS lead_ms
FROM (SELECT * FROM entries WHERE level = 'ERROR') e
LEFT JOIN (SELECT * FROM entries WHERE level = 'WARN') w
    ON w.host = e.host AND w.ts BETWEEN e.ts - INTERVAL 60 SECOND AND e.ts
QUALIFY row_number() OVER (
    PARTITION BY e.file_id, e.line_no ORDER BY w.ts DESC, w.file_id DESC, w.line_no DESC) = 1
