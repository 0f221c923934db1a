-- Runs of two or more letters, digits or underscores of the lower-cased strict text.
SELECT idx, regexp_extract_all(lower(sentence1 || ' ' || sentence2), '[\p{L}\p{N}_]{2,}') AS tokens
FROM train_pairs WHERE sentence1 IS NOT NULL AND sentence2 IS NOT NULL
