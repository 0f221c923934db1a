-- Training labels ranked by frequency, ties by label text.
SELECT CAST(label AS VARCHAR) AS label, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS class_index
FROM train_pairs WHERE label IN (0, 1) GROUP BY label
