WITH leads AS (
    SELECT host, floor(max(epoch_us(ts) - epoch_us(shipped_at)) / 1000)::BIGINT AS lead_ms
    FROM entries WHERE abs(epoch_us(ts) - epoch_us(shipped_at)) <= 300000000 GROUP BY host
)
SELECT row_number() OVER (ORDER BY corrected_ts, file_id, line_no) AS seq, *
FROM (
    SELECT file_id, line_no, service, host, ts, coalesce(lead_ms, 0) AS offset_ms,
           ts - to_milliseconds(offset_ms) AS corrected_ts, line
    FROM entries LEFT JOIN leads USING (host)
)
