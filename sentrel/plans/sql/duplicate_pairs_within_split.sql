-- Pair keys held by more than one row of a split.
WITH s AS (
  SELECT 'train' AS split, idx, sentence1, sentence2, label FROM train_pairs
  UNION ALL SELECT 'validation', idx, sentence1, sentence2, label FROM validation_pairs
  UNION ALL SELECT 'test', idx, sentence1, sentence2, label FROM test_pairs
), n AS (
  SELECT split, idx, label,
         trim(regexp_replace(lower(sentence1), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS n1,
         trim(regexp_replace(lower(sentence2), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS n2
  FROM s WHERE sentence1 IS NOT NULL AND sentence2 IS NOT NULL
)
SELECT split, least(n1, n2) AS sentence_a, greatest(n1, n2) AS sentence_b,
       count(*) AS rows, count(DISTINCT idx) AS distinct_idx, count(DISTINCT label) AS labels
FROM n GROUP BY split, least(n1, n2), greatest(n1, n2)
HAVING count(*) > 1
