-- Exact ROC AUC of the Jaccard score per split: P(pos > neg) + P(tie) / 2.
WITH s AS (
  SELECT 'validation' AS split, idx, sentence1, sentence2, label FROM validation_pairs
  UNION ALL SELECT 'test', idx, sentence1, sentence2, label FROM test_pairs
), t AS (
  SELECT split, idx, label,
         coalesce(list_distinct(list_filter(regexp_split_to_array(lower(sentence1), '[ \t\n\r\f\v]'), lambda x: x <> '')), []) AS a,
         coalesce(list_distinct(list_filter(regexp_split_to_array(lower(sentence2), '[ \t\n\r\f\v]'), lambda x: x <> '')), []) AS b
  FROM s
), c AS (
  SELECT split, idx, label, len(list_intersect(a, b)) AS shared,
         len(a) + len(b) - len(list_intersect(a, b)) AS u FROM t
), scored AS (
  SELECT split, idx, label, CASE WHEN u = 0 THEN 0.0 ELSE shared / u END AS score
  FROM c WHERE label IN (0, 1)
), g AS (
  SELECT split, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY split, score
), w AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY split ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
         sum(pos) OVER (PARTITION BY split) AS p, sum(neg) OVER (PARTITION BY split) AS n
  FROM g
)
SELECT split, CAST(any_value(p) AS BIGINT) AS positives, CAST(any_value(n) AS BIGINT) AS negatives,
       CASE WHEN any_value(p) = 0 OR any_value(n) = 0 THEN NULL
            ELSE sum(pos * (neg_below + 0.5 * neg)) / (any_value(p) * any_value(n)) END AS auc
FROM w GROUP BY split
