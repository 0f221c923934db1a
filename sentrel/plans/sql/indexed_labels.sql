-- Validation and test labels with the class index learned on training; unknown labels left out.
WITH o AS (
  SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS class_index
  FROM train_pairs WHERE label IN (0, 1) GROUP BY label
), s AS (
  SELECT 'validation' AS split, idx, label FROM validation_pairs
  UNION ALL SELECT 'test', idx, label FROM test_pairs
)
SELECT s.split, s.idx, s.label, o.class_index FROM s JOIN o ON s.label = o.label
