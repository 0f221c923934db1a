"""Jobs over the request log as a table: decoding, rejects, lateness, clients, popular pairs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentrel.functions.requests import decode_requests
from sentrel.sources.requests import read_requests
from sentrel.sources.splits import SPLITS, read_split, table_path

QUANTILE_ACCURACY = 10000
LATE_AFTER_SECONDS = 300


def requests_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, table_path(data_dir, "pair_requests"))


def decoded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_requests(requests_table(spark, data_dir))


def delay_seconds(received: str = "received_at", sent: str = "sent_at"):
    """Arrival minus send time in seconds, with microseconds; negative when the client is ahead."""
    return (F.unix_micros(F.col(received)) - F.unix_micros(F.col(sent))) / F.lit(1_000_000.0)


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's two decoded sentences, or the reason the endpoint rejects it."""
    return decoded_requests(spark, data_dir).select("request_seq", "sentence1", "sentence2", "error")


def request_rejections_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients per validation outcome (accepted or the error)."""
    decoded = decoded_requests(spark, data_dir)
    return (decoded.groupBy(F.coalesce("error", F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("client_id").alias("distinct_clients")))


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests arriving more than five minutes after sending, or sent 'after' arrival."""
    reqs = requests_table(spark, data_dir).filter(F.col("sent_at").isNotNull())
    delay = delay_seconds()
    kind = (F.when(delay > LATE_AFTER_SECONDS, F.lit("late")).when(delay < 0, F.lit("ahead")))
    return (reqs.select("request_seq", "client_id", delay.alias("delay_seconds"), kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


def client_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: requests, distinct request ids, rejects, first and last arrival."""
    decoded = decoded_requests(spark, data_dir)
    return decoded.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("request_id").alias("distinct_ids"),
        F.sum(F.col("error").isNotNull().cast("long")).alias("rejected"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))


def top_requested_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most requested (sentence1, sentence2) pairs among accepted requests.

    Counting is a partial aggregation, so the hot demo pair is combined
    map-side; only the top ``k`` groups reach the final ranking.
    """
    accepted = decoded_requests(spark, data_dir).filter(F.col("error").isNull())
    groups = accepted.groupBy("sentence1", "sentence2").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client_id").alias("clients"))
    order = [F.col("requests").desc(), F.col("sentence1"), F.col("sentence2")]
    top = groups.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "sentence1", "sentence2", "requests", "clients"))


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``sentence1, sentence2, split, idx, label`` over the three splits."""
    parts = [read_split(spark, data_dir, s).select(
        "sentence1", "sentence2", F.lit(s).alias("split"), "idx", "label") for s in SPLITS]
    return (reduce(DataFrame.unionByName, parts)
            .filter(F.col("sentence1").isNotNull() & F.col("sentence2").isNotNull())
            .distinct())


def requests_with_known_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests matched to labelled rows with exactly the same two sentences.

    The labelled side is reduced to distinct rows. Spark broadcasts it if its size in bytes allows,
    and otherwise splits the partitions that hold the hot demo pair.
    """
    accepted = (decoded_requests(spark, data_dir).filter(F.col("error").isNull())
                .select("request_seq", "sentence1", "sentence2"))
    labelled = labelled_pairs(spark, data_dir)
    matched = accepted.join(labelled, ["sentence1", "sentence2"])
    return matched.select("request_seq", "split", "idx", "label")


def approx_request_latency_quantiles(spark: SparkSession, data_dir: str,
                                     quantiles: tuple[float, ...] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Approximate delivery-delay quantiles per client (rank error below n/10000).

    ``percentile_approx`` keeps a bounded summary per task and client and
    merges them, so the heaviest client is summarised in parallel.
    """
    reqs = requests_table(spark, data_dir).filter(F.col("sent_at").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = reqs.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(delay_seconds(), qs, QUANTILE_ACCURACY).alias("v"))
    return (agg.select("client_id", "rows",
                       F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("delay_seconds"))))
            .select("client_id", F.col("q").cast("double"), "rows",
                    F.col("delay_seconds").cast("double")))
