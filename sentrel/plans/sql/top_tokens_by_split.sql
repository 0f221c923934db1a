-- The 50 most frequent word tokens of each split, ties by token.
WITH s AS (
  SELECT 'train' AS split, sentence1, sentence2 FROM train_pairs
  UNION ALL SELECT 'validation', sentence1, sentence2 FROM validation_pairs
  UNION ALL SELECT 'test', sentence1, sentence2 FROM test_pairs
), v AS (
  SELECT split, sentence1 AS s FROM s UNION ALL SELECT split, sentence2 FROM s
), tok AS (
  SELECT split, unnest(regexp_extract_all(lower(s), '[\p{L}\p{N}_]{2,}')) AS token FROM v WHERE s IS NOT NULL
), c AS (
  SELECT split, token, count(*) AS occurrences FROM tok GROUP BY split, token
), r AS (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY occurrences DESC, token) AS rank FROM c
)
SELECT split, CAST(rank AS INTEGER) AS rank, token, occurrences FROM r WHERE rank <= 50
