"""Idempotent micro-batch sinks and readers of their current content."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from sentrel.session import data_key, work_path


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = (),
                fmt: str = "parquet") -> None:
    """Write one micro-batch under ``batch_id=<id>``, replacing what a previous attempt wrote."""
    (df.withColumn("batch_id", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, "batch_id").format(fmt).save(path))


def read_or_empty(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty one with ``schema`` when nothing was written yet."""
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Per key, the row with the greatest ``order`` (the newest update of a changelog)."""
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("__row"))
    return picked.select(*keys, "__row.*").drop(order)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query; raise if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")


def fresh_run_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new folder for one run's outputs and checkpoints below the shared folder."""
    return work_path(spark, "streams", data_key(data_dir), job, uuid.uuid4().hex)
