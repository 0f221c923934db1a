"""Jobs that write tables: partition replacement and set-aside rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sentrel.plans import hashed_model, pairs
from tests.conftest import as_bag, data_dir


def test_rewriting_one_split_leaves_the_other(spark, scratch):
    out = os.path.join(scratch, "scored")
    both = as_bag(hashed_model.write_scored_splits(spark, data_dir("odd"), out).collect())
    test_files = sorted(os.listdir(os.path.join(out, "split=test")))
    again = hashed_model.write_scored_splits(spark, data_dir("odd"), out, splits=("validation",))
    assert as_bag(again.collect()) == both
    assert sorted(os.listdir(os.path.join(out, "split=test"))) == test_files


def test_quarantine_holds_every_set_aside_row(spark, scratch):
    path = os.path.join(scratch, "quarantine")
    reasons = pairs.validate_pairs(spark, data_dir("odd"), quarantine=path)
    table = spark.read.parquet(path)
    assert table.count() == reasons.count()
    assert {"idx", "sentence1", "sentence2", "label", "reason", "split"} <= set(table.columns)
    bad = table.filter(F.col("reason") == "bad_label").select("label").distinct().collect()
    assert all(r.label not in (0, 1) and r.label is not None for r in bad)
