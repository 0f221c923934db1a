-- Sentences joined by one space; null when either is null.
SELECT idx, sentence1 || ' ' || sentence2 AS text FROM train_pairs
