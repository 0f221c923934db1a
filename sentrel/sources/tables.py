"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sentrel.session import work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps then start from finished files, so the plan above is computed
    once and a lost executor costs no more than its own tasks. The folder is
    new on each call, and the file system removes it when the application ends.
    """
    spark = df.sparkSession
    path = work_path(spark, "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)
