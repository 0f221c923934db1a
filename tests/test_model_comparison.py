"""The context model, the training-size curve and the preview of a model change."""

from __future__ import annotations

import random
from sentrel.plans import context_model, models, serving
from sentrel.sources.splits import PAIR_SCHEMA, split_table, table_path
from tests.conftest import data_dir

DATA = data_dir("odd")


def random_pairs(spark, n: int, seed: int):
    """Sentences of random words, related exactly when they share one besides the target; made up for the test."""
    rng = random.Random(seed)
    words = ["".join(rng_word) for rng_word in zip(*[iter(random.Random(1).choices("abcdefghijklm", k=3000 * 5))] * 5)]
    rows = []
    for i in range(n):
        first, second = rng.sample(words, 8), rng.sample(words, 8)
        if rng.random() < 0.5:
            second[rng.randrange(8)] = rng.choice(first)
        label = int(bool(set(first) & set(second)))
        rows.append((i, "target", " ".join([*first, "target"]), " ".join(["Target", *second]), label))
    return spark.createDataFrame(rows, "idx long, word string, sentence1 string, sentence2 string, label long")


def test_context_model_report(spark):
    rows = {r.split: r for r in context_model.train_context_model(spark, DATA).collect()}
    for split in ("validation", "test"):
        pairs = spark.read.parquet(f"{DATA}/{split}_pairs.parquet").filter(
            "label IN (0, 1) AND sentence1 IS NOT NULL AND sentence2 IS NOT NULL")
        assert (rows[split].rows, rows[split].positives) == (pairs.count(), pairs.filter("label = 1").count())
        assert 0.5 < rows[split].auc <= 1


def test_context_model_without_a_class(spark, scratch):
    for split in ("train", "validation", "test"):
        spark.createDataFrame([(1, "w", "a", "b", None, None, None, None, 1)] if split != "test" else [], PAIR_SCHEMA).write.parquet(
            table_path(scratch, split_table(split)))
    rows = context_model.train_and_evaluate(spark, scratch, f"{scratch}/model").collect()
    assert sorted(tuple(r) for r in rows) == [("test", 0, 0, None), ("validation", 1, 1, None)]


def test_model_change(spark):
    rows = serving.model_change_preview(spark, DATA).collect()
    assert len({(r.sentence1, r.sentence2) for r in rows}) == len(rows)
    accepted = serving.accepted_requests(spark, DATA)
    assert sum(r.requests for r in rows) == accepted.count()
    assert all(r.changed == (r.served != r.candidate) and 1 <= r.clients <= r.requests for r in rows)
    answered = models.hashed_model(spark, DATA).score(accepted).select("sentence1", "sentence2", "predicted_label").distinct().collect()
    now = {(r.sentence1, r.sentence2): r.served for r in rows}
    assert {(r.sentence1, r.sentence2): "Related" if r.predicted_label == 1 else "Not Related" for r in answered} == now
    assert {r.candidate for r in rows} == {"Related", "Not Related"}
