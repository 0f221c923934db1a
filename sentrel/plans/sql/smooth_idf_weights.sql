-- Smoothed IDF ln((1+N)/(1+df)) + 1 of each vocabulary term.
WITH rows_ AS (
  SELECT regexp_extract_all(lower(sentence1 || ' ' || sentence2), '[\p{L}\p{N}_]{2,}') AS toks
  FROM train_pairs WHERE label IN (0, 1) AND sentence1 IS NOT NULL AND sentence2 IS NOT NULL
), top AS (
  SELECT term, count(*) AS count FROM (SELECT unnest(toks) AS term FROM rows_)
  GROUP BY term ORDER BY count DESC, term LIMIT 1000
), vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id, count FROM top
), df AS (
  SELECT term, count(*) AS doc_freq FROM (SELECT unnest(list_distinct(toks)) AS term FROM rows_) GROUP BY term
), idf AS (
  SELECT v.term_id, v.term, CAST(coalesce(df.doc_freq, 0) AS BIGINT) AS doc_freq,
         ln((1 + (SELECT count(*) FROM rows_)) / (1 + coalesce(df.doc_freq, 0))) + 1 AS idf
  FROM vocab v LEFT JOIN df ON v.term = df.term
)
SELECT term_id, term, doc_freq, idf FROM idf
