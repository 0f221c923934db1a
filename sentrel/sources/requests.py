"""The request log: raw JSON scoring requests in order of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("request_id", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The request log as a bounded table."""
    df = spark.read.parquet(path)
    missing = [f.name for f in REQUEST_SCHEMA.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks column(s) {', '.join(missing)}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in REQUEST_SCHEMA.fields])


def request_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log as a stream of Parquet files landing in ``folder``.

    ``file_glob`` limits which file names of the folder belong to the log.
    Files are taken oldest first, so a log landed in arrival order streams in
    arrival order.
    """
    reader = (spark.readStream.schema(REQUEST_SCHEMA)
              .option("pathGlobFilter", file_glob)
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def request_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``pair_requests`` table below ``data_dir`` as a stream, be it one file or a folder of part files.

    Spark streams from folders and path patterns but not from the path of one
    file, so the table is named by a pattern that only it matches.
    """
    return spark.readStream.schema(REQUEST_SCHEMA).parquet(f"{data_dir.rstrip('/')}/pair_requests.parque[t]")
