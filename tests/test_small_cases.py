"""Small hand-checked cases for text, features, labels and metrics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sentrel.functions.text import pair_text, pair_text_strict, whitespace_tokens, word_tokens
from sentrel.operators.labels import label_frequency_order
from sentrel.plans.tokens import with_bucket
from tests.conftest import as_bag


def test_pair_text_variants(spark):
    df = spark.createDataFrame([(None, "b"), (None, None), ("", ""), ("a", None)], "s1 string, s2 string")
    got = df.select(pair_text("s1", "s2").alias("t"), pair_text_strict("s1", "s2").alias("u")).collect()
    assert [(r.t, r.u) for r in got] == [("b", None), ("", None), (" ", " "), ("a", None)]


@pytest.mark.parametrize("text,tokens", [
    ("A  b", ["a", "", "b"]), (" a", ["", "a"]), ("a  ", ["a"]), ("", [""]), (" ", []),
    ("a\tb\nc", ["a", "b", "c"]), ("a\xa0b", ["a\xa0b"]), ("Hi, you.", ["hi,", "you."]),
])
def test_whitespace_tokens(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "text string")
    assert whitespace_tokens(df).first().tokens == tokens


def test_word_tokens(spark):
    df = spark.createDataFrame([("A café's x_1 über-groß 42 云计算",)], "text string")
    assert word_tokens(df).first().tokens == ["café", "x_1", "über", "groß", "42", "云计算"]


def test_hash_buckets_match_the_model(spark):
    expected = {"": 372, "a": 467, ".": 828, "and": 891, "room": 494, "board": 454,
                "fish": 376, "hook": 86, "é": 903, "云计算": 791}
    df = spark.createDataFrame([(t,) for t in expected], "token string")
    got = {r.token: r.bucket for r in with_bucket(df).collect()}
    assert got == expected


def _train(spark, texts, labels):
    rows = [(i, t, "", lab) for i, (t, lab) in enumerate(zip(texts, labels))]
    return spark.createDataFrame(rows, "idx long, sentence1 string, sentence2 string, label long")


@pytest.mark.parametrize("labels,order", [
    ([1, 0], ["0", "1"]), ([0, 0, 1], ["0", "1"]), ([1, 1, 0], ["1", "0"]),
])
def test_label_order(spark, labels, order):
    df = spark.createDataFrame([(lab,) for lab in labels + [None, -1]], "label long")
    got = label_frequency_order(df).orderBy("class_index").collect()
    assert [r.label for r in got] == order


def test_vector_long_form_keeps_stored_zeros(spark):
    from sentrel.functions.vectors import vector_entries
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(1, Vectors.sparse(5, [1, 3], [0.0, 2.5])), (2, Vectors.dense([1.0, 0.0]))],
                               ["id", "v"])
    got = as_bag(vector_entries(df, "v", "i", "x", ["id"]).collect())
    assert got == [(1, 1, 0.0), (1, 3, 2.5), (2, 0, 1.0), (2, 1, 0.0)]


def test_strict_text_null_propagates(spark):
    df = spark.createDataFrame([("a", None)], "sentence1 string, sentence2 string")
    assert df.select(pair_text_strict().alias("t")).first().t is None
    assert df.select(F.concat_ws(" ", "sentence1", "sentence2").alias("t")).first().t == "a"
