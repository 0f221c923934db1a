-- Lower-cased text split at each single white-space character, trailing empty tokens dropped.
WITH t AS (
  SELECT idx, lower(concat_ws(' ', sentence1, sentence2)) AS text FROM train_pairs
), r AS (
  SELECT idx, text, regexp_replace(text, '[ \t\n\r\f\v]+$', '') AS kept FROM t
)
SELECT idx, CASE WHEN kept = '' AND text <> '' THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(kept, '[ \t\n\r\f\v]') END AS tokens
FROM r
