-- Rows that stay when unusable, leaked, contradictory and repeated pairs go.
WITH s AS (
  SELECT 1 AS rank, 'train' AS split, idx, sentence1, sentence2, label FROM train_pairs
  UNION ALL SELECT 2, 'validation', idx, sentence1, sentence2, label FROM validation_pairs
  UNION ALL SELECT 3, 'test', idx, sentence1, sentence2, label FROM test_pairs
), n AS (
  SELECT *, trim(regexp_replace(lower(sentence1), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS n1,
         trim(regexp_replace(lower(sentence2), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS n2
  FROM s WHERE sentence1 IS NOT NULL AND sentence2 IS NOT NULL
), k AS (
  SELECT rank, split, idx, label, least(n1, n2) AS sentence_a, greatest(n1, n2) AS sentence_b FROM n
), l AS (
  SELECT *, max(rank) OVER (PARTITION BY sentence_a, sentence_b) AS last FROM k
)
SELECT split, sentence_a, sentence_b, min(idx) AS idx, min(label) AS label
FROM l WHERE rank = last AND label IN (0, 1)
GROUP BY split, sentence_a, sentence_b HAVING min(label) = max(label)
