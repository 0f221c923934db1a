"""Answering requests in batches with a model trained earlier, and watching what clients ask.

None of these jobs fits a model: they load the one saved for the training
split, or the one at a path they are given.

    python -m sentrel.plans.serving --model hdfs:///models/pairs-hashed \\
        --requests hdfs:///logs/pair_requests.parquet --output hdfs:///answers
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentrel.functions.requests import decode_requests, response_json
from sentrel.functions.text import with_pair_key
from sentrel.functions.times import utc_day
from sentrel.operators.hashed import HashedModel, verdict
from sentrel.operators.vocab import VocabModel
from sentrel.plans.models import hashed_model, hashed_model_path, load_model, vocab_model_path
from sentrel.session import build_session, work_path
from sentrel.sources.requests import read_requests
from sentrel.sources.splits import scan_split_dir, table_path

ACCEPTED, REJECTED = 200, 422


def answers(model: HashedModel, requests: DataFrame) -> DataFrame:
    """``request_seq, status, response`` for each request: the endpoint's status and JSON answer."""
    scored = model.score(decode_requests(requests))
    accepted = F.col("error").isNull()
    return scored.select(
        "request_seq", F.when(accepted, ACCEPTED).otherwise(REJECTED).alias("status"),
        F.when(accepted, response_json(prediction=verdict())).alias("response"))


def answer_requests(spark: SparkSession, model_path: str, requests_path: str, output: str) -> DataFrame:
    """Answer the log at ``requests_path`` with the model saved at ``model_path``; write and return the answers."""
    answers(HashedModel(load_model(model_path)), read_requests(spark, requests_path)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def answer_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every request of the log with the saved hashed model."""
    output = work_path(spark, "answers", uuid.uuid4().hex)
    return answer_requests(spark, hashed_model_path(spark, data_dir), table_path(data_dir, "pair_requests"), output)


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's accepted requests with their two sentences; retries are kept."""
    return decode_requests(read_requests(spark, table_path(data_dir, "pair_requests"))).filter(F.col("error").isNull())


def unlabelled_pairs(requests: DataFrame, labelled: DataFrame) -> DataFrame:
    """``sentence_a, sentence_b, requests, clients`` for each requested pair that ``labelled`` does not contain.

    Both sides are reduced to one row per pair before they meet, so a pair that everybody asks about is one row.
    """
    asked = with_pair_key(requests).groupBy("sentence_a", "sentence_b").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client_id").alias("clients"))
    present = labelled.filter(F.col("sentence1").isNotNull() & F.col("sentence2").isNotNull())
    known = with_pair_key(present).select("sentence_a", "sentence_b").distinct()
    return asked.join(known, ["sentence_a", "sentence_b"], "left_anti")


def score_unlabelled_pairs(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Requested pairs in no split, with the saved vocabulary model's probability that they are related.

    Those near 0.5 are the ones to label next. Case, white space and the order of the sentences make no difference.
    """
    model = VocabModel(load_model(model_path or vocab_model_path(spark, data_dir)))
    pairs = unlabelled_pairs(accepted_requests(spark, data_dir), scan_split_dir(spark, data_dir))
    scored = model.score(pairs.withColumns({"sentence1": F.col("sentence_a"), "sentence2": F.col("sentence_b")}))
    return scored.select("sentence_a", "sentence_b", "requests", "clients", "p_related")


def changed_verdicts(requests: DataFrame, served: HashedModel, candidate: VocabModel) -> DataFrame:
    """Each requested pair with both models' verdicts, and how many requests and clients asked for it.

    ``requests`` are accepted ones. They are reduced to one row per pair of exact strings before any model sees them.
    """
    asked = requests.groupBy("sentence1", "sentence2").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client_id").alias("clients"))
    columns = ["sentence1", "sentence2", "requests", "clients"]
    now = served.score(asked).select(*columns, verdict().alias("served"))
    new = candidate.score(now).withColumn("candidate", verdict())
    return new.select(*columns, "served", "candidate", (F.col("served") != F.col("candidate")).alias("changed"))


def preview_model_change(spark: SparkSession, served_path: str, candidate_path: str, requests_path: str) -> DataFrame:
    """Compare the saved hashed model at ``served_path`` with the saved vocabulary model at ``candidate_path``."""
    accepted = decode_requests(read_requests(spark, requests_path)).filter(F.col("error").isNull())
    return changed_verdicts(accepted, HashedModel(load_model(served_path)), VocabModel(load_model(candidate_path)))


def model_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which requested pairs would get another verdict if the vocabulary model replaced the hashed one."""
    return preview_model_change(spark, hashed_model_path(spark, data_dir), vocab_model_path(spark, data_dir),
                                table_path(data_dir, "pair_requests"))


def drift_by_client(verdicts: DataFrame) -> DataFrame:
    """Per client and day, the share answered Related beside the same share over all earlier days.

    ``verdicts`` has ``client_id, day, prediction``. It is reduced to one row per client and day before the
    history is summed, so a client with very many requests weighs no more than another.
    """
    daily = verdicts.groupBy("client_id", "day").agg(
        F.count(F.lit(1)).alias("accepted"), F.count_if(F.col("prediction") == "Related").alias("related"))
    earlier = Window.partitionBy("client_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    history = F.coalesce(F.sum("accepted").over(earlier), F.lit(0))
    return (daily.withColumns({"history_accepted": history, "history_related": F.sum("related").over(earlier)})
            .withColumns({"related_share": F.col("related") / F.col("accepted"),
                          "history_share": F.try_divide("history_related", "history_accepted")})
            .select("client_id", "day", "accepted", "related_share", "history_accepted", "history_share",
                    (F.col("related_share") - F.col("history_share")).alias("change")))


def score_drift_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose traffic changes: daily share of Related verdicts against the client's own history."""
    scored = hashed_model(spark, data_dir).score(accepted_requests(spark, data_dir))
    return drift_by_client(scored.select("client_id", utc_day("received_at").alias("day"), verdict().alias("prediction")))


def main(argv: list[str] | None = None) -> None:
    """Command line: answer a log of requests with a saved model."""
    parser = argparse.ArgumentParser(description="Answer a log of scoring requests with a saved hashed model.")
    parser.add_argument("--model", required=True, help="folder of the saved pipeline")
    parser.add_argument("--requests", required=True, help="Parquet table of requests")
    parser.add_argument("--output", required=True, help="where to write the answers; replaced if it exists")
    args = parser.parse_args(argv)
    spark = build_session("sentrel-answer-requests")
    answer_requests(spark, args.model, args.requests, args.output).groupBy("status").count().show()


if __name__ == "__main__":
    main()
