"""Sound training data: splits without bad, repeated or leaked pairs, and labels that training pairs imply."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrel.functions.text import normalised_sentence, normalised_word, unordered_pair, with_pair_key
from sentrel.operators.components import components
from sentrel.operators.labels import is_binary_label, rejection_reason
from sentrel.session import work_path
from sentrel.sources.splits import (ALL_COLUMNS, EVAL_SPLITS, REQUIRED_COLUMNS, SPLITS, read_split, scan_split_dir,
                                    split_table, table_path)
from sentrel.sources.tables import written

LEAKED, CONFLICT, REPEAT = "leaked", "conflict", "repeat"
PAIR_KEY = ["sentence_a", "sentence_b"]


def with_clean_reason(pairs: DataFrame) -> DataFrame:
    """Add the pair key and ``reason``: why a row is left out of its split, null if it stays.

    ``pairs`` has ``split`` and the columns of a pair table. A pair belongs to the last split that holds it, so an
    evaluation pair never also trains the model. Each pair is reduced to one row of facts before these are joined back,
    which keeps a pair that is repeated very often from gathering in one task.
    """
    rank = F.array_position(F.array(*map(F.lit, SPLITS)), F.col("split"))
    rows = written(with_pair_key(pairs).withColumns({
        "rank": rank, "row": F.monotonically_increasing_id(), "bad": rejection_reason()}), "keyed-pairs")
    usable = F.col("bad").isNull()
    by_split = (rows.filter(F.col("sentence1").isNotNull() & F.col("sentence2").isNotNull()).groupBy(*PAIR_KEY, "rank")
                .agg(F.min(F.when(usable, F.col("label"))).alias("least"), F.max(F.when(usable, F.col("label"))).alias("most"),
                     F.min(F.when(usable, F.struct("idx", "row"))).alias("first")))
    facts = by_split.groupBy(*PAIR_KEY).agg(F.max(F.struct("rank", "least", "most", "first")).alias("last"))
    reason = (F.when(F.col("bad").isNotNull(), F.col("bad"))
              .when(F.col("rank") < F.col("last.rank"), F.lit(LEAKED))
              .when(F.col("last.least") < F.col("last.most"), F.lit(CONFLICT))
              .when(F.col("row") != F.col("last.first.row"), F.lit(REPEAT)))
    return rows.join(facts, PAIR_KEY, "left").withColumn("reason", reason).drop("rank", "row", "bad", "last")


def write_clean_splits(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write the three splits to ``output`` without the rows that spoil training or evaluation.

    ``output`` gets one table per split, with all columns as read, so every job can take it as its data folder. The rows
    left out go to its table ``left_out_pairs``, with split and reason. Returns the rows kept.
    """
    tagged = written(with_clean_reason(scan_split_dir(spark, data_dir, ALL_COLUMNS)), "tagged-pairs")
    kept = tagged.filter(F.col("reason").isNull())
    for split in SPLITS:
        kept.filter(F.col("split") == split).select(*ALL_COLUMNS).write.mode("overwrite").parquet(
            table_path(output, split_table(split)))
    tagged.filter(F.col("reason").isNotNull()).select("split", *ALL_COLUMNS, "reason").write.mode("overwrite").parquet(
        table_path(output, "left_out_pairs"))
    return with_pair_key(scan_split_dir(spark, output)).select("split", *PAIR_KEY, "idx", "label")


def clean_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The splits without unusable, leaked, contradictory and repeated pairs, written anew."""
    return write_clean_splits(spark, data_dir, work_path(spark, "clean", uuid.uuid4().hex))


def _usage(sentence: str) -> Column:
    """A short name for a target word in a sentence; null where the sentence is missing or blank."""
    text, word = normalised_sentence(sentence), normalised_word("word")
    named = F.concat(F.coalesce(F.concat(F.length(word).cast("string"), F.lit(":"), word), F.lit("-:")), text)
    return F.when(text != "", F.md5(named))


def implied_labels(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``implied_label`` and ``contradicted``, as far as chains of ``train`` pairs settle them.

    Sentences that use a word in the same meaning form groups. Two sentences of one group are related; those of two
    groups that any unrelated pair separates are not. A group with an unrelated pair inside contradicts itself.
    """
    links = written(train.filter(is_binary_label()).select("label", _usage("sentence1").alias("u"), _usage("sentence2").alias("v"))
                    .filter(F.col("u").isNotNull() & F.col("v").isNotNull()).distinct(), "usage-links")
    groups = components(links.filter("label = 1").select("u", "v"))

    def grouped(rows: DataFrame) -> DataFrame:
        for usage in ("u", "v"):
            of = groups.select(F.col("node").alias(usage), F.col("root").alias(f"{usage}_root"))
            rows = rows.join(of, usage, "left").withColumn(f"{usage}_group", F.coalesce(f"{usage}_root", usage))
        low, high = unordered_pair(F.col("u_group"), F.col("v_group"))
        present = F.col("u").isNotNull() & F.col("v").isNotNull()
        return rows.withColumns({"low": F.when(present, low), "high": F.when(present, high)}).drop(
            "u", "v", "u_root", "v_root", "u_group", "v_group")

    apart = grouped(links.filter("label = 0")).select("low", "high").distinct().withColumn("apart", F.lit(True))
    asked = grouped(pairs.withColumns({"u": _usage("sentence1"), "v": _usage("sentence2")})).join(apart, ["low", "high"], "left")
    same, separated = F.col("low") == F.col("high"), F.col("apart").isNotNull()
    return asked.withColumns({
        "implied_label": F.when(same, 1).when(separated, 0).cast("long"),
        "contradicted": F.coalesce(same & separated, F.lit(False))}).drop("low", "high", "apart")


def implied_pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test pairs with the label that follows from training pairs, if any does.

    They expose leakage that a comparison of whole pairs misses, and fill in labels that were withheld.
    """
    columns = (*REQUIRED_COLUMNS, "word")
    found = implied_labels(read_split(spark, data_dir, "train", columns), scan_split_dir(spark, data_dir, columns, EVAL_SPLITS))
    return found.select("split", "idx", "label", "implied_label", "contradicted")
