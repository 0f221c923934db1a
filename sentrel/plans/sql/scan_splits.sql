-- The three splits as one table, each row tagged with its split.
SELECT 'train' AS split, idx, sentence1, sentence2, label FROM train_pairs
UNION ALL
SELECT 'validation', idx, sentence1, sentence2, label FROM validation_pairs
UNION ALL
SELECT 'test', idx, sentence1, sentence2, label FROM test_pairs
