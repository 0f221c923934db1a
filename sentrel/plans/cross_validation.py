"""Does the hashed model work on words it was never trained on?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrel.functions.text import normalised_word
from sentrel.operators import metrics
from sentrel.operators.hashed import HashedModel, fit_hashed
from sentrel.operators.labels import is_binary_label
from sentrel.plans.tokens import with_bucket
from sentrel.sources.splits import REQUIRED_COLUMNS, read_split

FOLDS = 5


def with_fold(pairs: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``fold``, the same for all pairs of a target word, and the normalised ``word``; null counts as empty.

    Each distinct word is hashed once.
    """
    rows = pairs.withColumn("word", F.coalesce(normalised_word("word"), F.lit("")))
    words = with_bucket(rows.select("word").distinct(), "word")
    return rows.join(words.select("word", (F.col("bucket") % folds).alias("fold")), "word")


def cross_validate(pairs: DataFrame, folds: int = FOLDS, max_iter: int = 100) -> DataFrame:
    """Per fold: its words, rows and positives, and how the model fitted on the other folds does on it.

    ``auc`` and ``accuracy`` are null where the other folds lack a label. All folds are scored in one job.
    """
    rows = with_fold(pairs.filter(is_binary_label()), folds).persist()
    try:
        stats = rows.groupBy("fold").agg(
            F.count_distinct("word").alias("words"), F.count(F.lit(1)).alias("rows"), F.sum("label").alias("positives"))
        found = stats.collect()  # one row per fold
        scored = []
        for fold in found:
            others = [other for other in found if other["fold"] != fold["fold"]]
            positives, total = (sum(other[c] for other in others) for c in ("positives", "rows"))
            if 0 < positives < total:
                model = HashedModel(fit_hashed(rows.filter(F.col("fold") != fold["fold"]), max_iter=max_iter))
                scored.append(model.score(rows.filter(F.col("fold") == fold["fold"])).select(
                    "fold", "label", "margin", "predicted_label"))
        results = {}
        if scored:
            together = reduce(DataFrame.unionByName, scored)
            right = together.groupBy("fold").agg(F.avg((F.col("label") == F.col("predicted_label")).cast("double")).alias("accuracy"))
            auc = metrics.exact_auc(together, ["fold"], "margin").select("fold", "auc")
            results = {r["fold"]: (r["auc"], r["accuracy"]) for r in auc.join(right, "fold").collect()}
        out = [(f["fold"], f["words"], f["rows"], f["positives"], *results.get(f["fold"], (None, None))) for f in found]
        return rows.sparkSession.createDataFrame(
            out, "fold int, words long, rows long, positives long, auc double, accuracy double")
    finally:
        rows.unpersist()


def unseen_word_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hashed model five times, each time without a fifth of the target words, and test it on them."""
    return cross_validate(read_split(spark, data_dir, "train", (*REQUIRED_COLUMNS, "word")))
