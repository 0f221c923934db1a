-- Rows to set aside, with the first failing check.
WITH s AS (
  SELECT 'train' AS split, * FROM train_pairs
  UNION ALL SELECT 'validation', * FROM validation_pairs
  UNION ALL SELECT 'test', * FROM test_pairs
), r AS (
  SELECT split, idx,
         CASE WHEN label IS NULL THEN 'null_label'
              WHEN label NOT IN (0, 1) THEN 'bad_label'
              WHEN sentence1 IS NULL OR sentence2 IS NULL THEN 'null_sentence' END AS reason
  FROM s
)
SELECT * FROM r WHERE reason IS NOT NULL
