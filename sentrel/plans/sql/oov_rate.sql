-- Share of validation and test word tokens never seen in training text.
WITH s AS (
  SELECT 'train' AS split, sentence1, sentence2 FROM train_pairs
  UNION ALL SELECT 'validation', sentence1, sentence2 FROM validation_pairs
  UNION ALL SELECT 'test', sentence1, sentence2 FROM test_pairs
), v AS (
  SELECT split, sentence1 AS s FROM s UNION ALL SELECT split, sentence2 FROM s
), tok AS (
  SELECT split, unnest(regexp_extract_all(lower(s), '[\p{L}\p{N}_]{2,}')) AS token FROM v WHERE s IS NOT NULL
), known AS (
  SELECT DISTINCT token FROM tok WHERE split = 'train'
)
SELECT split, count(*) AS tokens,
       count(*) FILTER (WHERE token NOT IN (SELECT token FROM known)) AS oov_tokens,
       count(*) FILTER (WHERE token NOT IN (SELECT token FROM known)) / count(*) AS oov_rate
FROM tok WHERE split IN ('validation', 'test') GROUP BY split
