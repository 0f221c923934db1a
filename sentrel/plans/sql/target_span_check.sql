-- Every stored span that does not point at the target word.
WITH s AS (
  SELECT 'train' AS split, * FROM train_pairs
  UNION ALL SELECT 'validation', * FROM validation_pairs
  UNION ALL SELECT 'test', * FROM test_pairs
), spans AS (
  SELECT split, idx, 1 AS sentence_no, sentence1 AS s, start1 AS b, end1 AS e, word FROM s
  UNION ALL
  SELECT split, idx, 2, sentence2, start2, end2, word FROM s
), checked AS (
  SELECT split, idx, sentence_no,
         CASE WHEN s IS NULL OR b IS NULL OR e IS NULL THEN 'null'
              WHEN NOT (b >= 0 AND b < e AND e <= length(s)) THEN 'out_of_range'
              WHEN coalesce(lower(substring(s, b + 1, e - b)) NOT IN (
                     w, w || 's', w || 'd', w || 'ed', w || 'ing', regexp_replace(w, 'e$', '') || 'ing'), true)
                THEN 'mismatch' END AS problem
  FROM (SELECT *, regexp_replace(lower(word), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS w FROM spans)
)
SELECT split, idx, CAST(sentence_no AS INTEGER) AS sentence_no, problem FROM checked WHERE problem IS NOT NULL
