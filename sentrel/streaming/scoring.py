"""The scoring endpoint as a stream, and aggregates over its verdicts.

The saved hashed model is loaded once when the stream starts.  Each request
body is validated; accepted pairs are scored and answered ``Related`` or
``Not Related``; rejected requests are kept with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentrel.functions.times import utc_day
from sentrel.functions.requests import decode_requests, response_json
from sentrel.operators.hashed import HashedModel, verdict
from sentrel.plans.models import hashed_model, hashed_model_path, load_model
from sentrel.plans.serving import ACCEPTED, answer_requests
from sentrel.sources.requests import request_log_stream
from sentrel.sources.splits import read_split, table_path
from sentrel.streaming.sinks import (fresh_run_dir, latest_per_key, read_or_empty, run_to_end,
                                     write_batch)

RESPONSE_SCHEMA = "request_seq long, response string"
REJECT_SCHEMA = ("request_seq long, request_id string, client_id string, received_at timestamp, "
                 "body string, error string")


def score_requests(model: HashedModel, requests: DataFrame) -> DataFrame:
    """Decode and score requests (batch or stream): adds sentence1, sentence2, error, prediction."""
    scored = model.score(decode_requests(requests))
    return (scored.withColumn("prediction", F.when(F.col("error").isNull(), verdict("predicted_label")))
            .drop("margin", "probability_related", "predicted_label"))


def start_scorer(requests: DataFrame, model_path: str, output: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the scorer over a request stream.

    Outputs below ``output``: ``responses`` (each request's number and its
    answer, the JSON object ``{sentence1, sentence2, prediction}``) and
    ``rejects`` (the raw request and its error), both Parquet.
    """
    model = HashedModel(load_model(model_path))

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_requests(batch).persist()
        try:
            accepted = decoded.filter(F.col("error").isNull()).select(
                "request_seq", "sentence1", "sentence2")
            answers = model.score(accepted).select(
                "request_seq", response_json(prediction=verdict("predicted_label")).alias("response"))
            write_batch(answers, f"{output}/responses", batch_id)
            rejects = decoded.filter(F.col("error").isNotNull()).select(
                "request_seq", "request_id", "client_id", "received_at", "body", "error")
            write_batch(rejects, f"{output}/rejects", batch_id)
        finally:
            decoded.unpersist()

    writer = (requests.writeStream.foreachBatch(handle)
              .option("checkpointLocation", f"{checkpoint}/scorer").queryName("request_scorer"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def scorer_results(spark: SparkSession, output: str) -> DataFrame:
    """All answers and rejects written so far: ``request_seq, sentence1, sentence2, prediction, error``."""
    responses = read_or_empty(spark, f"{output}/responses", RESPONSE_SCHEMA + ", batch_id int")
    rejects = read_or_empty(spark, f"{output}/rejects", REJECT_SCHEMA + ", batch_id int")
    answer = F.from_json("response", "sentence1 string, sentence2 string, prediction string")
    return (responses.select("request_seq", answer.alias("answer")).select("request_seq", "answer.*",
                             F.lit(None).cast("string").alias("error"))
            .unionByName(rejects.select("request_seq", F.lit(None).cast("string").alias("sentence1"),
                                        F.lit(None).cast("string").alias("sentence2"),
                                        F.lit(None).cast("string").alias("prediction"), "error")))


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log through the saved hashed model; return every answer and reject."""
    run = fresh_run_dir(spark, "score", data_dir)
    stream = request_log_stream(spark, data_dir)
    run_to_end(start_scorer(stream, hashed_model_path(spark, data_dir), f"{run}/out", f"{run}/checkpoint"))
    return scorer_results(spark, f"{run}/out")


def _changelog_query(agg: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    """Run a streaming aggregation in update mode, appending each batch's updated rows."""
    return (agg.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: write_batch(df, path, batch_id))
            .option("checkpointLocation", checkpoint).queryName(name)
            .trigger(availableNow=True).start())


def daily_verdict_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of arrival: accepted requests and the share answered Related (streamed)."""
    model = hashed_model(spark, data_dir)
    run = fresh_run_dir(spark, "verdict_share", data_dir)
    scored = score_requests(model, request_log_stream(spark, data_dir))
    agg = (scored.filter(F.col("error").isNull())
           .groupBy(utc_day("received_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("accepted"),
                F.avg((F.col("prediction") == "Related").cast("double")).alias("related_share")))
    run_to_end(_changelog_query(agg, f"{run}/daily", f"{run}/checkpoint", "daily_verdict_share"))
    out = read_or_empty(spark, f"{run}/daily", "day date, accepted long, related_share double, batch_id int")
    return latest_per_key(out, ["day"])


def known_test_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exact (sentence1, sentence2) of labelled test rows whose labels agree."""
    test = read_split(spark, data_dir, "test").filter(F.col("label").isin(0, 1))
    return (test.groupBy("sentence1", "sentence2")
            .agg(F.count_distinct("label").alias("labels"), F.min("label").alias("known_label"))
            .filter(F.col("labels") == 1).drop("labels"))


def start_accuracy(requests: DataFrame, model: HashedModel, known: DataFrame, output: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Per batch and UTC day, how many requests ask about a ``known`` pair and how many verdicts were right.

    A batch is reduced to one row per day and pair before the join, so a pair that
    everybody asks about does not land in one task request by request.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        asked = decode_requests(batch).filter(F.col("error").isNull()).groupBy(
            utc_day("received_at").alias("day"), "sentence1", "sentence2").agg(F.count(F.lit(1)).alias("n"))
        right = F.col("predicted_label") == F.col("known_label")
        matched = model.score(asked.join(known, ["sentence1", "sentence2"]))
        write_batch(matched.groupBy("day").agg(
            F.sum("n").alias("matched"), F.sum(F.when(right, F.col("n")).otherwise(0)).alias("right")), output, batch_id)

    writer = (requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .queryName("online_accuracy"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def online_accuracy_known_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: streamed requests matching a labelled test pair, and verdict accuracy on them."""
    run = fresh_run_dir(spark, "online_accuracy", data_dir)
    run_to_end(start_accuracy(request_log_stream(spark, data_dir), hashed_model(spark, data_dir),
                              known_test_labels(spark, data_dir), f"{run}/daily", f"{run}/checkpoint"))
    out = read_or_empty(spark, f"{run}/daily", "day date, matched long, right long, batch_id int")
    return out.groupBy("day").agg(F.sum("matched").alias("matched"), F.sum("right").alias("right")).select(
        "day", "matched", (F.col("right") / F.col("matched")).alias("accuracy"))


def compare_answers(streamed: DataFrame, batch: DataFrame) -> DataFrame:
    """``request_seq, streamed, batch, same`` for every request that either side answered.

    Both have ``request_seq, prediction``. A request that only one side answered is a difference too.
    """
    both = (streamed.select("request_seq", F.col("prediction").alias("streamed"))
            .join(batch.select("request_seq", F.col("prediction").alias("batch")), "request_seq", "full"))
    return both.withColumn("same", F.coalesce(F.col("streamed") == F.col("batch"), F.lit(False)))


def check_agreement(spark: SparkSession, requests: DataFrame, requests_path: str, model_path: str, output: str) -> DataFrame:
    """Answer the same log as a stream and as a batch and compare; those that differ also go to ``output``/different.

    ``requests`` is the stream of the table at ``requests_path``.
    """
    run_to_end(start_scorer(requests, model_path, f"{output}/stream", f"{output}/checkpoint"))
    streamed = scorer_results(spark, f"{output}/stream").filter(F.col("error").isNull())
    batch = answer_requests(spark, model_path, requests_path, f"{output}/batch").filter(F.col("status") == ACCEPTED)
    verdicts = batch.select("request_seq", F.get_json_object("response", "$.prediction").alias("prediction"))
    compare_answers(streamed, verdicts).write.parquet(f"{output}/compared")
    compared = spark.read.parquet(f"{output}/compared")
    compared.filter(~F.col("same")).write.parquet(f"{output}/different")
    return compared


def stream_batch_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted request's verdict from the stream and from the batch job, which should never differ."""
    return check_agreement(spark, request_log_stream(spark, data_dir), table_path(data_dir, "pair_requests"),
                           hashed_model_path(spark, data_dir), fresh_run_dir(spark, "agreement", data_dir))
