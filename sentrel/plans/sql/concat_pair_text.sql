-- Sentences joined by one space, a null sentence left out with its space.
SELECT idx, concat_ws(' ', sentence1, sentence2) AS text FROM train_pairs
