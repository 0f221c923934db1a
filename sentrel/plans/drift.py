"""How far the words that clients send have moved from the training text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrel.functions.text import pair_text, whitespace_tokens
from sentrel.functions.times import utc_day
from sentrel.operators.labels import is_binary_label
from sentrel.plans.serving import accepted_requests
from sentrel.plans.tokens import with_bucket
from sentrel.sources.splits import read_split


def token_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, token, n``: occurrences of each white-space token of the rows' sentences."""
    tokens = whitespace_tokens(rows.withColumn("text", pair_text()), "text", "tokens")
    return tokens.select(*keys, F.explode("tokens").alias("token")).groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n"))


def divergence(day: DataFrame, training: DataFrame) -> DataFrame:
    """``day, divergence``: Jensen-Shannon divergence, in bits, of each day's bucket counts from those of training.

    Both tables have ``bucket, n``, the first also ``day``. The result is 0 for equal shares and 1 where no bucket is
    shared. Buckets that a day lacks add half their training share, so only those it has are joined.
    """
    total = training.agg(F.sum("n")).first()[0]
    trained = training.select("bucket", (F.col("n") / F.lit(total or 1)).alias("p"))
    shares = (day.join(day.groupBy("day").agg(F.sum("n").alias("total")), "day").join(trained, "bucket", "left")
              .select("day", F.coalesce("p", F.lit(0.0)).alias("p"), (F.col("n") / F.col("total")).alias("q")))
    middle = (F.col("p") + F.col("q")) / 2
    parts = [F.when(F.col(x) > 0, F.col(x) * F.log2(F.col(x) / middle) / 2).otherwise(0.0) for x in "pq"]
    value = F.sum(parts[0] + parts[1]) + (1 - F.sum("p")) / 2
    return shares.groupBy("day").agg((F.greatest(value, F.lit(0.0)) if total else F.lit(None).cast("double")).alias("divergence"))


def feature_drift(requests: DataFrame, train: DataFrame) -> DataFrame:
    """Per day: accepted requests, their tokens, how many training never saw, and the divergence of the hash buckets.

    ``requests`` has ``day, sentence1, sentence2``. Tokens are counted per day and token before anything is joined, so
    frequent tokens and busy days are spread over all tasks.
    """
    known = with_bucket(token_counts(train, []))
    asked = token_counts(requests, ["day"]).join(known.select("token", F.lit(True).alias("known")), "token", "left")
    asked = with_bucket(asked.withColumn("unseen", F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).drop("known"))
    by_bucket = asked.groupBy("day", "bucket").agg(F.sum("n").alias("n"), F.sum("unseen").alias("unseen")).persist()
    try:
        apart = divergence(by_bucket, known.groupBy("bucket").agg(F.sum("n").alias("n")))
        counts = by_bucket.groupBy("day").agg(F.sum("n").alias("tokens"), F.sum("unseen").alias("unseen_tokens"))
        days = requests.groupBy("day").agg(F.count(F.lit(1)).alias("accepted"))
        rows = days.join(counts, "day", "left").join(apart, "day", "left").fillna(0, ["tokens", "unseen_tokens"]).select(
            "day", "accepted", "tokens", "unseen_tokens", "divergence")
        return rows.sparkSession.createDataFrame(rows.collect(), rows.schema)  # one row per day
    finally:
        by_bucket.unpersist()


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of arrival, how far requests lie from the labelled training text, to tell when to train again."""
    requests = accepted_requests(spark, data_dir).withColumn("day", utc_day("received_at"))
    return feature_drift(requests.select("day", "sentence1", "sentence2"),
                         read_split(spark, data_dir, "train").filter(is_binary_label()))
