-- Accuracy of always answering the most frequent training label (0 on a tie).
WITH m AS (
  SELECT CASE WHEN count(*) FILTER (WHERE label = 1) > count(*) FILTER (WHERE label = 0) THEN 1 ELSE 0 END AS majority
  FROM train_pairs
), s AS (
  SELECT 'validation' AS split, label FROM validation_pairs
  UNION ALL SELECT 'test', label FROM test_pairs
)
SELECT split, CAST(any_value(m.majority) AS BIGINT) AS majority_label, count(*) AS rows,
       avg(CASE WHEN label = m.majority THEN 1.0 ELSE 0.0 END) AS accuracy
FROM s, m WHERE label IN (0, 1) GROUP BY split
