-- Rows, repeats, label mix, missing and blank sentences and longest sentence per split.
WITH s AS (
  SELECT 'train' AS split, * FROM train_pairs
  UNION ALL SELECT 'validation', * FROM validation_pairs
  UNION ALL SELECT 'test', * FROM test_pairs
), d AS (
  SELECT split, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM s) GROUP BY split
)
SELECT s.split,
       count(*) AS rows,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(DISTINCT idx) AS distinct_idx,
       count(*) FILTER (WHERE label = 0) AS label_0,
       count(*) FILTER (WHERE label = 1) AS label_1,
       count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) AS label_other,
       count(*) FILTER (WHERE sentence1 IS NULL OR sentence2 IS NULL) AS null_sentence,
       count(*) FILTER (WHERE regexp_replace(sentence1, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') = ''
                           OR regexp_replace(sentence2, '^[ \t\n\r]+|[ \t\n\r]+$', '', 'g') = '') AS blank_sentence,
       CAST(max(greatest(length(sentence1), length(sentence2))) AS INTEGER) AS max_chars
FROM s JOIN d ON s.split = d.split
GROUP BY s.split
