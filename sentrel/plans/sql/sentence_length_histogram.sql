-- Sentences per split, sentence number and white-space token count capped at 50.
WITH s AS (
  SELECT 'train' AS split, sentence1, sentence2 FROM train_pairs
  UNION ALL SELECT 'validation', sentence1, sentence2 FROM validation_pairs
  UNION ALL SELECT 'test', sentence1, sentence2 FROM test_pairs
), v AS (
  SELECT split, 1 AS sentence_no, sentence1 AS s FROM s
  UNION ALL SELECT split, 2, sentence2 FROM s
)
SELECT split, CAST(sentence_no AS INTEGER) AS sentence_no,
       CAST(least(len(list_filter(regexp_split_to_array(s, '[ \t\n\r\f\v]'), lambda x: x <> '')), 50) AS INTEGER) AS tokens,
       count(*) AS sentences
FROM v WHERE s IS NOT NULL
GROUP BY ALL
