"""Streaming counts over the request log: deduplication, hourly and daily aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentrel.functions.times import utc_day, utc_hour
from sentrel.functions.requests import decode_requests
from sentrel.sources.requests import request_log_stream
from sentrel.streaming.sinks import (fresh_run_dir, latest_per_key, read_or_empty, run_to_end,
                                     write_batch)

KEPT_SCHEMA = "request_id string, received_at timestamp, request_seq long, client_id string"


# --- retries ------------------------------------------------------------------

def start_dedup(requests: DataFrame, output: str, checkpoint: str,
                available_now: bool = True) -> list[StreamingQuery]:
    """Keep the first arrival per request id (earliest received_at, then smaller request_seq).

    Rows with an id go through a streaming aggregation whose state holds the
    earliest arrival per id; each batch appends the ids it changed.  Rows
    without an id are all kept and appended as they come.  Both outputs are
    keyed by batch id, so a restart repeats nothing.
    """
    first = (requests.filter(F.col("request_id").isNotNull())
             .groupBy("request_id")
             .agg(F.min(F.struct("received_at", "request_seq", "client_id")).alias("first"))
             .select("request_id", "first.*"))
    unkeyed = requests.filter(F.col("request_id").isNull()).select(
        "request_id", "received_at", "request_seq", "client_id")
    queries = []
    for name, df, mode in (("keyed", first, "update"), ("unkeyed", unkeyed, "append")):
        w = (df.writeStream.outputMode(mode)
             .foreachBatch(lambda b, i, path=f"{output}/{name}": write_batch(b, path, i))
             .option("checkpointLocation", f"{checkpoint}/{name}").queryName(f"dedup_{name}"))
        queries.append((w.trigger(availableNow=True) if available_now else w).start())
    return queries


def dedup_results(spark: SparkSession, output: str) -> DataFrame:
    """The kept rows: ``request_seq, request_id, client_id, received_at``."""
    keyed = read_or_empty(spark, f"{output}/keyed", KEPT_SCHEMA + ", batch_id int")
    kept = (keyed.groupBy("request_id")
            .agg(F.min(F.struct("received_at", "request_seq", "client_id")).alias("r"))
            .select("request_id", "r.*"))
    unkeyed = read_or_empty(spark, f"{output}/unkeyed", KEPT_SCHEMA + ", batch_id int").drop("batch_id")
    return kept.unionByName(unkeyed).select("request_seq", "request_id", "client_id", "received_at")


def dedup_requests_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log and drop client retries, keeping each id's first arrival."""
    run = fresh_run_dir(spark, "dedup", data_dir)
    stream = request_log_stream(spark, data_dir)
    for q in start_dedup(stream, f"{run}/out", f"{run}/checkpoint"):
        run_to_end(q)
    return dedup_results(spark, f"{run}/out")


# --- hourly counts ----------------------------------------------------------------

HOUR_PAIRS_SCHEMA = ("day_key string, window_start timestamp, client_id string, requests long, "
                     "accepted long, batch_id int")
HOURLY_SCHEMA = "window_start timestamp, requests long, accepted long, clients long, batch_id int"


def _hourly_batch(spark: SparkSession, output: str):
    """foreachBatch handler: add the batch's per (hour, client) counts, re-emit touched hours."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_requests(batch.filter(F.col("sent_at").isNotNull()))
        hour = utc_hour("sent_at")
        partial = (decoded.groupBy(F.date_format(hour, "yyyyMMdd").alias("day_key"),
                                   hour.alias("window_start"), "client_id")
                   .agg(F.count(F.lit(1)).alias("requests"),
                        F.sum(F.col("error").isNull().cast("long")).alias("accepted")))
        write_batch(partial, f"{output}/hour_clients", batch_id, partition_cols=("day_key",))
        updated = touched_hours(read_or_empty(spark, f"{output}/hour_clients", HOUR_PAIRS_SCHEMA), batch_id)
        write_batch(updated.groupBy("window_start").agg(
            F.sum("requests").alias("requests"), F.sum("accepted").alias("accepted"),
            F.count_distinct("client_id").alias("clients")), f"{output}/hourly", batch_id)

    return handle


def touched_hours(so_far: DataFrame, batch_id: int) -> DataFrame:
    """The counts, over all batches, of the hours that batch ``batch_id`` touched.

    Its days, a handful, are named in the plan, so the partitions of all other days are never listed or read.
    """
    own = so_far.filter(F.col("batch_id") == batch_id)
    days = [r["day_key"] for r in own.select("day_key").distinct().collect()]
    return (so_far.filter(F.col("day_key").isin(days))
            .join(own.select("day_key", "window_start").distinct(), ["day_key", "window_start"], "left_semi"))


def start_hourly_counts(spark: SparkSession, requests: DataFrame, output: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Hourly requests, accepted requests and distinct clients by send time.

    Late rows still count: each batch adds its per (hour, client) counts to a
    table partitioned by day and appends a fresh row for every hour it
    touched.  The current count of an hour is its newest row.
    """
    w = (requests.writeStream.foreachBatch(_hourly_batch(spark, output))
         .option("checkpointLocation", f"{checkpoint}/hourly").queryName("request_counts_hourly"))
    return (w.trigger(availableNow=True) if available_now else w).start()


def hourly_results(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(read_or_empty(spark, f"{output}/hourly", HOURLY_SCHEMA), ["window_start"])


def request_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log; per hour of send time: requests, accepted and distinct clients."""
    run = fresh_run_dir(spark, "hourly", data_dir)
    stream = request_log_stream(spark, data_dir)
    run_to_end(start_hourly_counts(spark, stream, f"{run}/out", f"{run}/checkpoint"))
    return hourly_results(spark, f"{run}/out")


LATEST_SCHEMA = "latest timestamp, batch_id int"
CLOSING_SCHEMA = "window_start timestamp, requests long, accepted long, batch_id int"
LATE_SCHEMA = ("request_seq long, request_id string, client_id string, sent_at timestamp, received_at timestamp, "
               "window_start timestamp, watermark timestamp, batch_id int")


def _watermark(spark: SparkSession, output: str, delay: str, before: int | None = None) -> dt.datetime | None:
    """The latest send time of all batches, or those earlier than ``before``, less ``delay``."""
    latest = read_or_empty(spark, f"{output}/latest", LATEST_SCHEMA)
    earlier = latest if before is None else latest.filter(F.col("batch_id") < before)
    return earlier.agg((F.max("latest") - F.expr(f"INTERVAL {delay}")).alias("at")).first()["at"]


def start_watermarked_counts(requests: DataFrame, output: str, checkpoint: str,
                             watermark: str = "10 minutes",
                             available_now: bool = True) -> StreamingQuery:
    """Hourly counts by send time that close an hour once the watermark passes it.

    The watermark of a batch is the latest send time of the batches before it, less the delay. A row
    whose hour is closed by then is not counted but listed, with the watermark that it missed. (Spark's own watermark
    drops such rows without a trace.) Each batch writes its counts, its late rows and its latest send time
    under its number, so a batch that runs again replaces what it wrote.
    """
    spark = requests.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        at = F.lit(_watermark(spark, output, watermark, before=batch_id)).cast("timestamp")
        hour = utc_hour("sent_at")
        rows = (decode_requests(batch.filter(F.col("sent_at").isNotNull()))
                .withColumns({"window_start": hour, "watermark": at})
                .withColumn("late", F.coalesce(F.col("window_start") + F.expr("INTERVAL 1 hour") <= at, F.lit(False))))
        write_batch(rows.filter("late").select("request_seq", "request_id", "client_id", "sent_at", "received_at",
                                               "window_start", "watermark"), f"{output}/late", batch_id)
        write_batch(rows.filter("NOT late").groupBy("window_start").agg(
            F.count(F.lit(1)).alias("requests"), F.count_if(F.col("error").isNull()).alias("accepted")),
            f"{output}/counts", batch_id)
        write_batch(rows.agg(F.max("sent_at").alias("latest")), f"{output}/latest", batch_id)

    w = (requests.writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint).queryName("request_counts_watermarked"))
    return (w.trigger(availableNow=True) if available_now else w).start()


def closed_hours(spark: SparkSession, output: str, watermark: str = "10 minutes") -> DataFrame:
    """``window_start, window_end, requests, accepted`` of the hours that no further row can change."""
    end = F.col("window_start") + F.expr("INTERVAL 1 hour")
    counts = read_or_empty(spark, f"{output}/counts", CLOSING_SCHEMA)
    return (counts.filter(end <= F.lit(_watermark(spark, output, watermark)).cast("timestamp"))
            .groupBy("window_start", end.alias("window_end"))
            .agg(F.sum("requests").alias("requests"), F.sum("accepted").alias("accepted")))


def too_late(spark: SparkSession, output: str) -> DataFrame:
    """The requests that arrived after their hour was closed, with the watermark at that time."""
    return read_or_empty(spark, f"{output}/late", LATE_SCHEMA)


def request_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts with a 10-minute watermark: hours closed so far. Late rows are listed beside them."""
    run = fresh_run_dir(spark, "watermarked", data_dir)
    stream = request_log_stream(spark, data_dir)
    run_to_end(start_watermarked_counts(stream, f"{run}/out", f"{run}/checkpoint"))
    return closed_hours(spark, f"{run}/out")


def approx_distinct_clients_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of arrival: exact requests and estimated distinct clients (streamed).

    The streaming state holds one HyperLogLog++ sketch per day, so memory per
    day stays fixed however many clients call.
    """
    run = fresh_run_dir(spark, "daily_clients", data_dir)
    stream = request_log_stream(spark, data_dir)
    agg = stream.groupBy(utc_day("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("client_id", rsd).alias("clients"))
    q = (agg.writeStream.outputMode("update")
         .foreachBatch(lambda b, i: write_batch(b, f"{run}/out", i))
         .option("checkpointLocation", f"{run}/checkpoint").queryName("distinct_clients_daily")
         .trigger(availableNow=True).start())
    run_to_end(q)
    out = read_or_empty(spark, f"{run}/out", "day date, requests long, clients long, batch_id int")
    return latest_per_key(out, ["day"])
