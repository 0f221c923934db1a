-- Validation and test target words never used as a training target.
WITH w AS (
  SELECT 'train' AS split, regexp_replace(lower(word), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS word FROM train_pairs
  UNION ALL SELECT 'validation', regexp_replace(lower(word), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') FROM validation_pairs
  UNION ALL SELECT 'test', regexp_replace(lower(word), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') FROM test_pairs
)
SELECT split, word, count(*) AS rows
FROM w
WHERE split <> 'train' AND word IS NOT NULL
  AND word NOT IN (SELECT word FROM w WHERE split = 'train' AND word IS NOT NULL)
GROUP BY split, word
