"""Label checks and the class order a label indexer learns.

Training and evaluation validate labels first and set bad rows aside with a
reason, instead of failing late inside a model stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_LABEL = "null_label"
BAD_LABEL = "bad_label"
NULL_SENTENCE = "null_sentence"


def is_binary_label(label: str = "label") -> Column:
    return F.col(label).isin(0, 1)


def rejection_reason(label: str = "label", s1: str = "sentence1", s2: str = "sentence2",
                     check_sentences: bool = True) -> Column:
    """First failing check: null label, label not 0 or 1, then a null sentence."""
    reason = (F.when(F.col(label).isNull(), F.lit(NULL_LABEL))
              .when(~F.col(label).isin(0, 1), F.lit(BAD_LABEL)))
    if check_sentences:
        reason = reason.when(F.col(s1).isNull() | F.col(s2).isNull(), F.lit(NULL_SENTENCE))
    return reason


def split_valid(df: DataFrame, check_sentences: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(kept, set_aside)``; set-aside rows carry a ``reason`` column."""
    tagged = df.withColumn("reason", rejection_reason(check_sentences=check_sentences))
    return (tagged.filter(F.col("reason").isNull()).drop("reason"),
            tagged.filter(F.col("reason").isNotNull()))


def label_frequency_order(train: DataFrame, label: str = "label") -> DataFrame:
    """Class order by descending frequency, ties by label text: ``label, rows, class_index``.

    The result has one row per distinct label and is computed with one
    partial aggregation; the ranking runs over that handful of rows.
    """
    from pyspark.sql import Window
    counts = (train.filter(is_binary_label(label))
              .groupBy(F.col(label).cast("string").alias("label"))
              .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.orderBy(F.col("rows").desc(), F.col("label"))
    return counts.withColumn("class_index", (F.row_number().over(w) - 1).cast("double"))
