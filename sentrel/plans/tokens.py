"""Token statistics: frequencies, hash buckets, out-of-vocabulary rates and heavy tokens."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrel.functions.text import pair_text, whitespace_tokens, word_token_array
from sentrel.functions.vectors import vector_entries
from sentrel.operators.labels import is_binary_label
from sentrel.operators.sketches import heavy_hitters
from sentrel.operators.topk import top_k_per_group
from sentrel.session import ensure_checkpoint_dir
from sentrel.sources.splits import for_each_split, read_split, scan_split_dir

NUM_BUCKETS = 1000


def with_bucket(tokens: DataFrame, token: str = "token", num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Adds ``bucket``: the bucket the model's HashingTF puts ``token`` in.

    Applied to distinct tokens, so the hashing runs once per token string.
    """
    one = tokens.withColumn("__one", F.array(F.col(token)))
    hashed = HashingTF(inputCol="__one", outputCol="__tf", numFeatures=num_buckets).transform(one)
    keep = [c for c in tokens.columns]
    return (vector_entries(hashed, "__tf", "bucket", "__n", keep)
            .select(*keep, F.col("bucket").cast("int")))


def _train_tokens(spark: SparkSession, data_dir: str, labelled_only: bool) -> DataFrame:
    train = read_split(spark, data_dir, "train")
    if labelled_only:
        train = train.filter(is_binary_label())
    return whitespace_tokens(train.withColumn("text", pair_text()), "text", "tokens")


def token_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct white-space token of labelled training rows: bucket, rows containing it, occurrences.

    One shuffle: every occurrence contributes to ``occurrences`` and every
    row's distinct tokens to ``doc_freq``, both summed in a single partial
    aggregation.
    """
    rows = _train_tokens(spark, data_dir, labelled_only=True)
    occ = rows.select(F.explode("tokens").alias("token"), F.lit(1).alias("o"), F.lit(0).alias("d"))
    docs = rows.select(F.explode(F.array_distinct("tokens")).alias("token"), F.lit(0).alias("o"),
                       F.lit(1).alias("d"))
    agg = occ.unionByName(docs).groupBy("token").agg(
        F.sum("d").cast("long").alias("doc_freq"), F.sum("o").cast("long").alias("occurrences"))
    return with_bucket(agg).select("token", "bucket", "doc_freq", "occurrences")


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hash bucket: distinct training tokens sharing it and their occurrences."""
    rows = _train_tokens(spark, data_dir, labelled_only=False)
    per_token = (rows.select(F.explode("tokens").alias("token"))
                 .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))
    return (with_bucket(per_token).groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("distinct_tokens"),
                 F.sum("occurrences").cast("long").alias("occurrences")))


def approx_heavy_tokens(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Tokens making up at least ``min_share`` of training token occurrences (Misra-Gries)."""
    ensure_checkpoint_dir(spark)
    rows = _train_tokens(spark, data_dir, labelled_only=False)
    values = rows.select(F.explode("tokens").alias("value"))
    return heavy_hitters(values, min_share).select(F.col("value").alias("token"), "share")


def _sentence_word_tokens(spark: SparkSession, data_dir: str, splits) -> DataFrame:
    pairs = scan_split_dir(spark, data_dir, splits=splits)
    sentences = pairs.select("split", F.explode(F.array("sentence1", "sentence2")).alias("s"))
    return (sentences.filter(F.col("s").isNotNull())
            .select("split", F.explode(word_token_array("s")).alias("token")))


def top_tokens_by_split(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent word tokens of each split, ties by token."""
    counts = (_sentence_word_tokens(spark, data_dir, ("train", "validation", "test"))
              .groupBy("split", "token").agg(F.count(F.lit(1)).alias("occurrences")))
    return top_k_per_group(counts, ["split"], [F.col("occurrences").desc(), F.col("token")], k) \
        .select("split", "rank", "token", "occurrences")


def oov_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of validation and test word tokens that never occur in training text.

    Evaluation tokens are counted per distinct token first; the join to the
    distinct training terms then carries one row per token string.
    """
    train_terms = (_sentence_word_tokens(spark, data_dir, ("train",))
                   .select("token").distinct().withColumn("known", F.lit(True)))
    counts = (_sentence_word_tokens(spark, data_dir, ("validation", "test"))
              .groupBy("split", "token").agg(F.count(F.lit(1)).alias("n")))
    joined = counts.join(train_terms, "token", "left")
    agg = joined.groupBy("split").agg(
        F.sum("n").cast("long").alias("tokens"),
        F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).cast("long").alias("oov_tokens"))
    return for_each_split(agg, ("tokens", "oov_tokens")).select(
        "split", "tokens", "oov_tokens",
        F.try_divide(F.col("oov_tokens").cast("double"), F.col("tokens")).alias("oov_rate"))
