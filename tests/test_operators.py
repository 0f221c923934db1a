"""Distributed operators against brute-force computations on rows the tests build."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentrel.operators.sketches import heavy_hitters
from sentrel.operators.topk import top_k_per_group
from tests.conftest import as_bag


def brute_auc(rows):
    pos = [s for s, lab in rows if lab == 1]
    neg = [s for s, lab in rows if lab == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _scores(seed, n, groups=("a", "b", "c")):
    rng = random.Random(seed)
    # Few distinct scores so that ties are common; odd rows carry a null score or a label of -1.
    return [(rng.choice(groups), rng.choice([None] + [round(rng.random(), 1) for _ in range(3)]),
             rng.choice([0, 1, 1, -1])) for _ in range(n)]


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    # One value holds a third of all rows; the rest follow a long tail.
    values = ["hot"] * 3000 + ["warm"] * 150 + ["edge"] * 95 + [f"t{rng.randint(0, 2000)}" for _ in range(5755)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(6)
    got = {r.value: r.share for r in heavy_hitters(df, 0.01, capacity=199).collect()}
    truth = Counter(values)
    total = len(values)
    for v, c in truth.items():
        if c >= 0.01 * total:
            assert v in got
        if c < 0.009 * total:
            assert v not in got
    for v, share in got.items():
        assert truth[v] / total - 1 / 200 <= share <= truth[v] / total


def test_top_k_per_group(spark):
    rows = [("a", i, f"x{i % 5}") for i in range(50)] + [("b", 3, "y"), ("b", 1, "z")]
    df = spark.createDataFrame(rows, "g string, n long, t string")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("t")], 3).select("g", "rank", "n").collect()
    assert as_bag(got) == [("a", 1, 49), ("a", 2, 48), ("a", 3, 47), ("b", 1, 3), ("b", 2, 1)]
