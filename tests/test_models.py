"""Properties of the two models: exact scoring, label decoding, and the penalised optimum."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentrel.operators.hashed import HashedModel, fit_hashed
from sentrel.sources.splits import read_split
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def train(spark):
    return read_split(spark, data_dir("sf0.001"), "train").persist()


@pytest.fixture(scope="module")
def hashed(train):
    return HashedModel(fit_hashed(train))


def test_margin_is_weights_dot_features(hashed, spark):
    val = read_split(spark, data_dir("sf0.001"), "validation")
    scored = hashed.score(val, keep_features=True).collect()
    weights, intercept = hashed.coefficients()
    w = np.array(weights)
    for r in scored:
        assert r.margin == pytest.approx(float(r.features.toArray() @ w + intercept), rel=1e-9, abs=1e-9)
        assert r.probability_related == pytest.approx(1 / (1 + np.exp(-r.margin)))
        assert r.predicted_label == (1 if r.margin > 0 else 0)


def test_swapping_sentences_changes_nothing(hashed, spark):
    # Holds for sentences with no white space at either end: an edge character adds an empty token.
    val = read_split(spark, data_dir("sf0.001"), "validation")
    for c in ("sentence1", "sentence2"):
        trimmed = F.regexp_replace(F.col(c), "^\\s+|\\s+$", "")
        val = val.filter((trimmed == F.col(c)) & (F.length(c) > 0))
    swapped = val.select("idx", F.col("sentence2").alias("sentence1"), F.col("sentence1").alias("sentence2"), "label")
    a = {r.idx: r.margin for r in hashed.score(val).collect()}
    b = {r.idx: r.margin for r in hashed.score(swapped).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k]) for k in a)


@pytest.mark.parametrize("flip", [False, True])
def test_verdicts_decode_under_either_label_order(spark, train, flip):
    # Flipping every label turns the majority class around; decoded predictions must follow.
    data = train.filter(F.col("label").isin(0, 1))
    if flip:
        data = data.withColumn("label", 1 - F.col("label"))
    model = HashedModel(fit_hashed(data))
    scored = model.score(data).collect()
    accuracy = np.mean([r.predicted_label == r.label for r in scored])
    assert accuracy > 0.9
    assert set(model.labels) == {"0", "1"}


def test_labels_outside_zero_one_are_not_indexed(hashed, spark):
    rows = spark.createDataFrame([(1, "a b", "c", -1), (2, "d", None, None)],
                                 "idx long, sentence1 string, sentence2 string, label long")
    out = hashed.score(rows).collect()
    assert [r.label for r in out] == [-1, None]


def _newton(x: np.ndarray, y: np.ndarray, c: float, iters: int = 50) -> np.ndarray:
    """Minimise 0.5*|w|^2 + c * sum(log loss), intercept unpenalised."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ theta))
        grad = reg @ theta + c * xa.T @ (p - y)
        hess = reg + c * (xa.T * (p * (1 - p))) @ xa
        theta -= np.linalg.solve(hess + 1e-12 * np.eye(d + 1), grad)
    return theta
