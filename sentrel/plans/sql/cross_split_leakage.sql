-- Validation and test rows whose normalised, unordered pair also occurs in training.
WITH s AS (
  SELECT 'train' AS split, idx, sentence1, sentence2, label FROM train_pairs
  UNION ALL SELECT 'validation', idx, sentence1, sentence2, label FROM validation_pairs
  UNION ALL SELECT 'test', idx, sentence1, sentence2, label FROM test_pairs
), n AS (
  SELECT split, idx, label,
         trim(regexp_replace(lower(sentence1), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS n1,
         trim(regexp_replace(lower(sentence2), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS n2
  FROM s WHERE sentence1 IS NOT NULL AND sentence2 IS NOT NULL
), k AS (
  SELECT split, idx, label, least(n1, n2) AS a, greatest(n1, n2) AS b FROM n
), t AS (
  SELECT a, b, count(*) AS train_matches, count(DISTINCT label) AS train_labels
  FROM k WHERE split = 'train' GROUP BY a, b
)
SELECT k.split, k.idx, t.train_matches, t.train_labels
FROM k JOIN t ON k.a = t.a AND k.b = t.b
WHERE k.split IN ('validation', 'test')
