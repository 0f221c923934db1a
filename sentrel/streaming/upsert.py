"""A responses table with one current row per request id, kept as a log of changes.

A batch only ever adds: its newest response per request id goes into a folder of its own.
Readers take the newest row per id (latest received_at, then larger request_seq). So no old row is
rewritten, a crash between two files loses nothing, and a batch that runs again replaces just what it wrote.

``compact`` folds all changes so far into a snapshot, after which readers start from there. A
snapshot counts only once it is complete, and it replaces no file that a reader may have open. Changes
that a snapshot covers, and older snapshots, are no longer read; their removal is left to the storage's
retention rules.

The stream's checkpoint lies in the table's folder, so batch numbers and changes always belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentrel.operators.hashed import HashedModel
from sentrel.plans.models import hashed_model_path, load_model
from sentrel.sources.requests import request_log_stream
from sentrel.streaming.scoring import score_requests
from sentrel.streaming.sinks import fresh_run_dir, read_or_empty, run_to_end, write_batch

COLUMNS = ("received_at", "request_seq", "sentence1", "sentence2", "prediction")
TABLE_SCHEMA = ("request_id string, received_at timestamp, request_seq long, sentence1 string, "
                "sentence2 string, prediction string")


def newest(rows: DataFrame) -> DataFrame:
    """One row per request id: the latest received, of equal ones the one with the larger number."""
    return (rows.groupBy("request_id").agg(F.max(F.struct(*COLUMNS)).alias("row"))
            .select("request_id", "row.*"))


def merge_responses(table: str, updates: DataFrame, batch_id: int) -> None:
    """Merge ``updates`` into ``table`` by request_id: update a match, insert otherwise."""
    write_batch(newest(updates), f"{table}/changes", batch_id)


def _last_snapshot(spark: SparkSession, table: str) -> int | None:
    """The last batch that the newest complete snapshot covers."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/snapshots/upto=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((int(f.getPath().getParent().getName().removeprefix("upto=")) for f in found), default=None)


def current_responses(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """The current row of each request id, or that after batch ``upto``."""
    changes = read_or_empty(spark, f"{table}/changes", TABLE_SCHEMA + ", batch_id int")
    if upto is not None:
        changes = changes.filter(F.col("batch_id") <= upto)
    covered = _last_snapshot(spark, table)
    if covered is None:
        return newest(changes)
    old = spark.read.schema(TABLE_SCHEMA).parquet(f"{table}/snapshots/upto={covered}")
    return newest(old.unionByName(changes.filter(F.col("batch_id") > covered).drop("batch_id")))


def compact(spark: SparkSession, table: str) -> int | None:
    """Fold all changes so far into a new snapshot and return the last batch it covers; None if nothing is new."""
    last = read_or_empty(spark, f"{table}/changes", TABLE_SCHEMA + ", batch_id int").agg(F.max("batch_id")).first()[0]
    if last is None or last == _last_snapshot(spark, table):
        return None
    current_responses(spark, table, last).write.mode("overwrite").parquet(f"{table}/snapshots/upto={last}")
    return last


def start_upserts(requests: DataFrame, model_path: str, table: str, available_now: bool = True) -> StreamingQuery:
    """Score accepted requests with an id and merge each micro-batch into ``table``."""
    model = HashedModel(load_model(model_path))
    scored = score_requests(model, requests).filter(
        F.col("error").isNull() & F.col("request_id").isNotNull())
    w = (scored.writeStream.foreachBatch(lambda rows, batch_id: merge_responses(table, rows, batch_id))
         .option("checkpointLocation", f"{table}/checkpoint").queryName("upsert_responses"))
    return (w.trigger(availableNow=True) if available_now else w).start()


def responses_table(spark: SparkSession, table: str) -> DataFrame:
    return current_responses(spark, table).select(
        "request_id", "request_seq", "sentence1", "sentence2", "prediction")


def upsert_responses_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scored requests into a responses table keyed by request id; return the table."""
    run = fresh_run_dir(spark, "responses", data_dir)
    run_to_end(start_upserts(request_log_stream(spark, data_dir), hashed_model_path(spark, data_dir), f"{run}/table"))
    return responses_table(spark, f"{run}/table")
