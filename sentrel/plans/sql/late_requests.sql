-- Requests arriving more than five minutes after sending, or claiming a send time after arrival.
WITH d AS (
  SELECT request_seq, client_id, (epoch_us(received_at) - epoch_us(sent_at)) / 1000000.0 AS delay_seconds
  FROM pair_requests WHERE sent_at IS NOT NULL
)
SELECT request_seq, client_id, delay_seconds,
       CASE WHEN delay_seconds > 300 THEN 'late' ELSE 'ahead' END AS kind
FROM d WHERE delay_seconds > 300 OR delay_seconds < 0
