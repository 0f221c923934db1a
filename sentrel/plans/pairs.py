"""Jobs over the labelled splits: reading, checking and profiling the pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrel.functions.text import normalised_word, pair_text, pair_text_strict, with_pair_key
from sentrel.operators import quality
from sentrel.operators.labels import rejection_reason
from sentrel.operators.topk import top_k_per_group
from sentrel.session import data_key, work_path
from sentrel.sources.splits import (ALL_COLUMNS, REQUIRED_COLUMNS, read_split, scan_split_dir,
                                    table_path, scan_splits as _scan_splits, split_table)

EVAL_SPLITS = ("validation", "test")
QUANTILE_ACCURACY = 10000


def scan_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three split tables as one, each row tagged with its split; values as read."""
    return _scan_splits(spark, *(table_path(data_dir, split_table(s))
                                 for s in ("train", "validation", "test")))


def preview_pairs(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest idx in each split, ranked 1..n."""
    pairs = scan_split_dir(spark, data_dir)
    return top_k_per_group(pairs, ["split"], [F.col("idx")], n).select(
        "split", "rank", "idx", "sentence1", "sentence2", "label")


def concat_pair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pairs joined into the text the hashed model reads (nulls left out)."""
    train = read_split(spark, data_dir, "train")
    return train.select("idx", pair_text("sentence1", "sentence2").alias("text"))


def concat_pair_text_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training pairs joined as the vocabulary model reads them (null if a sentence is)."""
    train = read_split(spark, data_dir, "train")
    return train.select("idx", pair_text_strict("sentence1", "sentence2").alias("text"))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, repeats, label mix, missing and blank sentences and longest sentence per split."""
    pairs = scan_split_dir(spark, data_dir, ALL_COLUMNS)
    return quality.split_profile(pairs, list(ALL_COLUMNS))


def validate_pairs(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Rows to set aside before training or evaluation, with the first failing check.

    All columns of those rows are written to a quarantine table (Parquet,
    partitioned by split); the result is read back from it.
    """
    pairs = scan_split_dir(spark, data_dir, ALL_COLUMNS)
    bad = pairs.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())
    path = quarantine or work_path(spark, "quarantine", data_key(data_dir), "pairs")
    bad.write.mode("overwrite").partitionBy("split").parquet(path)
    return spark.read.schema(bad.schema).parquet(path).select("split", "idx", "reason")


def target_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and target word: pairs, positives, negatives and positive rate."""
    pairs = scan_split_dir(spark, data_dir, (*REQUIRED_COLUMNS, "word"))
    return quality.target_word_stats(pairs)


def unseen_target_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test target words never used as a training target, with their row counts.

    Both sides are reduced to distinct words before the anti join.
    """
    pairs = scan_split_dir(spark, data_dir, ("idx", "word"))
    words = pairs.withColumn("word", normalised_word("word")).filter(F.col("word").isNotNull())
    train_words = words.filter(F.col("split") == "train").select("word").distinct()
    evaluated = (words.filter(F.col("split").isin(*EVAL_SPLITS))
                 .groupBy("split", "word").agg(F.count(F.lit(1)).alias("rows")))
    return evaluated.join(train_words, "word", "left_anti").select("split", "word", "rows")


def target_span_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored span that does not point at the target word, with the problem."""
    pairs = scan_split_dir(spark, data_dir, ALL_COLUMNS)
    return quality.target_span_problems(pairs)


def _keyed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = scan_split_dir(spark, data_dir)
    present = pairs.filter(F.col("sentence1").isNotNull() & F.col("sentence2").isNotNull())
    return with_pair_key(present)


def cross_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test rows whose pair (normalised, either order) also occurs in training.

    Training rows are first reduced to one row per pair key with its match
    and label counts, so the join carries one row per key from that side.
    """
    keyed = _keyed_pairs(spark, data_dir)
    train_keys = (keyed.filter(F.col("split") == "train")
                  .groupBy("sentence_a", "sentence_b")
                  .agg(F.count(F.lit(1)).alias("train_matches"),
                       F.count_distinct("label").alias("train_labels")))
    evaluated = keyed.filter(F.col("split").isin(*EVAL_SPLITS))
    return (evaluated.join(train_keys, ["sentence_a", "sentence_b"])
            .select("split", "idx", "train_matches", "train_labels"))


def duplicate_pairs_within_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair keys held by more than one row of a split, flagging disagreeing labels."""
    keyed = _keyed_pairs(spark, data_dir)
    groups = keyed.groupBy("split", "sentence_a", "sentence_b").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("idx").alias("distinct_idx"),
        F.count_distinct("label").alias("labels"))
    return groups.filter(F.col("rows") > 1)


def sentence_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences per split, sentence number and token count (50 meaning 50 or more)."""
    return quality.sentence_length_histogram(scan_split_dir(spark, data_dir))


def _sentence_values(pairs: DataFrame) -> DataFrame:
    both = F.array(F.col("sentence1"), F.col("sentence2"))
    return pairs.select("split", F.explode(both).alias("s")).filter(F.col("s").isNotNull())


def approx_sentence_length_quantiles(spark: SparkSession, data_dir: str,
                                     quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate length quantiles (code points) of all sentences per split.

    ``percentile_approx`` merges per-task summaries, with rank error below
    ``n / 10000``.
    """
    values = _sentence_values(scan_split_dir(spark, data_dir))
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = values.groupBy("split").agg(
        F.percentile_approx(F.length("s"), qs, QUANTILE_ACCURACY).alias("v"))
    return agg.select("split", F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("chars")))) \
              .select("split", F.col("q").cast("double"), F.col("chars").cast("int"))


def approx_distinct_tokens_per_split(spark: SparkSession, data_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct white-space tokens per split (HyperLogLog++, ~1% error)."""
    from sentrel.functions.text import whitespace_tokens
    pairs = scan_split_dir(spark, data_dir).withColumn("text", pair_text())
    rows = pairs.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    tokens = (whitespace_tokens(pairs, "text", "tokens")
              .select("split", F.explode("tokens").alias("token"))
              .groupBy("split").agg(F.approx_count_distinct("token", rsd).alias("distinct_tokens")))
    return (rows.join(tokens, "split", "left")
            .select("split", "rows", F.coalesce("distinct_tokens", F.lit(0)).cast("long")
                    .alias("distinct_tokens")))
