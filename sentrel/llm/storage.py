"""Input tables and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sentrel.sources.tables import written

__all__ = ["documents", "written"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
