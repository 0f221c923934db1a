-- Labels of evaluation pairs that follow from chains of training pairs.
WITH RECURSIVE s AS (
  SELECT 'train' AS split, idx, word, sentence1, sentence2, label FROM train_pairs
  UNION ALL SELECT 'validation', idx, word, sentence1, sentence2, label FROM validation_pairs
  UNION ALL SELECT 'test', idx, word, sentence1, sentence2, label FROM test_pairs
), n AS (
  SELECT split, idx, label,
         regexp_replace(lower(word), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS w,
         trim(regexp_replace(lower(sentence1), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS n1,
         trim(regexp_replace(lower(sentence2), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS n2
  FROM s
), u AS (
  SELECT split, idx, label,
         CASE WHEN n1 <> '' THEN to_json([w, n1])::VARCHAR END AS a,
         CASE WHEN n2 <> '' THEN to_json([w, n2])::VARCHAR END AS b
  FROM n
), t AS (
  SELECT DISTINCT a, b, label FROM u
  WHERE split = 'train' AND label IN (0, 1) AND a IS NOT NULL AND b IS NOT NULL
), e AS (
  SELECT a, b FROM t WHERE label = 1 UNION SELECT b, a FROM t WHERE label = 1
), reach AS (
  SELECT a AS usage, a AS other FROM e
  UNION SELECT r.usage, e.b FROM reach r JOIN e ON e.a = r.other
), g AS (
  SELECT usage, min(other) AS root FROM reach GROUP BY usage
), apart AS (
  SELECT DISTINCT least(coalesce(g1.root, a), coalesce(g2.root, b)) AS lo,
         greatest(coalesce(g1.root, a), coalesce(g2.root, b)) AS hi
  FROM t LEFT JOIN g g1 ON g1.usage = a LEFT JOIN g g2 ON g2.usage = b WHERE label = 0
), q AS (
  SELECT split, idx, label, a IS NOT NULL AND b IS NOT NULL AS present,
         coalesce(g1.root, a) AS x, coalesce(g2.root, b) AS y
  FROM u LEFT JOIN g g1 ON g1.usage = a LEFT JOIN g g2 ON g2.usage = b WHERE split <> 'train'
)
SELECT split, idx, label,
       CASE WHEN NOT present THEN NULL WHEN x = y THEN 1 WHEN lo IS NOT NULL THEN 0 END AS implied_label,
       present AND x = y AND lo IS NOT NULL AS contradicted
FROM q LEFT JOIN apart ON present AND lo = least(x, y) AND hi = greatest(x, y)
