-- The five rows with the smallest idx per split.
WITH s AS (
  SELECT 'train' AS split, idx, sentence1, sentence2, label FROM train_pairs
  UNION ALL SELECT 'validation', idx, sentence1, sentence2, label FROM validation_pairs
  UNION ALL SELECT 'test', idx, sentence1, sentence2, label FROM test_pairs
), r AS (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY idx) AS rank FROM s
)
SELECT split, CAST(rank AS INTEGER) AS rank, idx, sentence1, sentence2, label FROM r WHERE rank <= 5
