-- First arrival per request id (earliest received_at, then smaller request_seq); rows without an id kept.
SELECT request_seq, request_id, client_id, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, request_seq) AS rn
  FROM pair_requests WHERE request_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT request_seq, request_id, client_id, received_at FROM pair_requests WHERE request_id IS NULL
