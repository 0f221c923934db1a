"""Cleaned splits and implied labels on small hand-made rows."""

from __future__ import annotations

from sentrel.plans import clean
from sentrel.sources.splits import PAIR_SCHEMA, SPLITS, split_table, table_path
from tests.conftest import as_bag, data_dir


def test_cleaning_the_result_changes_nothing(spark, scratch):
    once = clean.write_clean_splits(spark, data_dir("odd"), f"{scratch}/once")
    twice = clean.write_clean_splits(spark, f"{scratch}/once", f"{scratch}/twice")
    assert as_bag(once.collect()) == as_bag(twice.collect())
    assert once.count() == once.select("sentence_a", "sentence_b").distinct().count()
    left_out = spark.read.parquet(f"{scratch}/once/left_out_pairs.parquet")
    rows = sum(spark.read.parquet(table_path(data_dir("odd"), split_table(s))).count() for s in SPLITS)
    assert once.count() + left_out.count() == rows
    assert spark.read.parquet(f"{scratch}/twice/left_out_pairs.parquet").count() == 0


def test_first_reason_that_holds(spark):
    rows = [("train", 1, "a", "b", 1), ("train", 2, "B ", "a", 1), ("train", 3, "c", "d", 1), ("test", 3, "D", "C", -1),
            ("train", 4, "e", "f", 0), ("train", 5, "f", "E", 1), ("train", 6, "g", "h", None), ("test", 7, "a", None, 1),
            ("validation", 8, "e", "g", 1), ("validation", 8, "e", "g", 1), ("validation", 0, "", " ", 0)]
    pairs = spark.createDataFrame(rows, "split string, idx long, sentence1 string, sentence2 string, label long")
    found = sorted((r.split, r.idx, r.reason or "") for r in clean.with_clean_reason(pairs).collect())
    assert found == [
        ("test", 3, "bad_label"), ("test", 7, "null_sentence"), ("train", 1, ""), ("train", 2, "repeat"), ("train", 3, "leaked"),
        ("train", 4, "conflict"), ("train", 5, "conflict"), ("train", 6, "null_label"),
        ("validation", 0, ""), ("validation", 8, ""), ("validation", 8, "repeat")]


def test_empty_splits(spark, scratch):
    for split in SPLITS:
        spark.createDataFrame([], PAIR_SCHEMA).write.parquet(table_path(f"{scratch}/none", split_table(split)))
    assert clean.write_clean_splits(spark, f"{scratch}/none", f"{scratch}/out").count() == 0
    assert clean.implied_pair_labels(spark, f"{scratch}/none").count() == 0


def test_chains_imply_labels(spark):
    schema = "idx long, word string, sentence1 string, sentence2 string, label long"
    train = spark.createDataFrame([
        (1, "w", "a", "b", 1), (2, "W ", "B", "c", 1), (3, "w", "c", "d", 0), (4, "w", "p", "q", 1), (5, "w", "q", "p ", 0),
        (6, None, "a", "z", 1), (7, "w", "d", "e", None), (8, "w", " ", "a", 1), (9, "w", " ", "d", 1)], schema)
    asked = [("w", "a", "c", 1, False), ("w", "a", "d", 0, False), ("w", "d", "A", 0, False), ("w", "p", "q", 1, True),
             ("w", "a", "p", None, False), (None, "z", "a", 1, False), ("w", "z", "a", None, False), ("w", "d", "e", None, False),
             ("w", "new", "new", 1, False), ("w", "", "a", None, False), ("w", None, "a", None, False)]
    pairs = spark.createDataFrame([(i, *row[:3], -1) for i, row in enumerate(asked)], schema)
    found = clean.implied_labels(train, pairs).orderBy("idx").collect()
    assert [(r.word, r.sentence1, r.sentence2, r.implied_label, r.contradicted) for r in found] == asked
