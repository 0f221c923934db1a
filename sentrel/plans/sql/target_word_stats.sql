-- Per split and normalised target word: rows, positives, negatives, positive rate.
WITH s AS (
  SELECT 'train' AS split, word, label FROM train_pairs
  UNION ALL SELECT 'validation', word, label FROM validation_pairs
  UNION ALL SELECT 'test', word, label FROM test_pairs
), n AS (
  SELECT split, regexp_replace(lower(word), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS word, label FROM s
)
SELECT split, word, count(*) AS rows,
       count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives,
       CASE WHEN count(*) FILTER (WHERE label IN (0, 1)) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE label = 1) / count(*) FILTER (WHERE label IN (0, 1)) END AS positive_rate
FROM n GROUP BY split, word
