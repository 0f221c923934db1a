"""Labelled sentence pairs, delivered as three split tables.

Each split is read with its declared column types; a table lacking a declared
column fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPLITS = ("train", "validation", "test")

PAIR_SCHEMA = T.StructType([
    T.StructField("idx", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("sentence1", T.StringType()),
    T.StructField("sentence2", T.StringType()),
    T.StructField("start1", T.IntegerType()),
    T.StructField("end1", T.IntegerType()),
    T.StructField("start2", T.IntegerType()),
    T.StructField("end2", T.IntegerType()),
    T.StructField("label", T.LongType()),
])

# Columns every pair table must carry; the span and word columns are optional.
REQUIRED_COLUMNS = ("idx", "sentence1", "sentence2", "label")


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder that holds one Parquet table per name."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def split_table(split: str) -> str:
    return f"{split}_pairs"


def read_pairs(spark: SparkSession, path: str,
               columns: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """Read one split with the declared types of ``columns``.

    Raises ``ValueError`` when the file lacks one of them.
    """
    df = spark.read.parquet(path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks column(s) {', '.join(missing)}")
    fields = {f.name: f.dataType for f in PAIR_SCHEMA.fields}
    return df.select(*[F.col(c).cast(fields[c]).alias(c) if c in fields else F.col(c)
                       for c in columns])


def scan_splits(spark: SparkSession, train: str, validation: str, test: str,
                columns: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    """The three splits as one table with a ``split`` column first."""
    parts = [read_pairs(spark, path, columns).select(F.lit(name).alias("split"), *columns)
             for name, path in zip(SPLITS, (train, validation, test))]
    return reduce(DataFrame.unionByName, parts)


def scan_split_dir(spark: SparkSession, data_dir: str,
                   columns: tuple[str, ...] = REQUIRED_COLUMNS,
                   splits: tuple[str, ...] = SPLITS) -> DataFrame:
    """``scan_splits`` over ``<data_dir>/<split>_pairs.parquet``, limited to ``splits``."""
    parts = [read_pairs(spark, table_path(data_dir, split_table(s)), columns)
             .select(F.lit(s).alias("split"), *columns) for s in splits]
    return reduce(DataFrame.unionByName, parts)


def read_split(spark: SparkSession, data_dir: str, split: str,
               columns: tuple[str, ...] = REQUIRED_COLUMNS) -> DataFrame:
    return read_pairs(spark, table_path(data_dir, split_table(split)), columns)


ALL_COLUMNS = tuple(f.name for f in PAIR_SCHEMA.fields)

EVAL_SPLITS = ("validation", "test")


def for_each_split(results: DataFrame, counts: tuple[str, ...] = (), splits: tuple[str, ...] = EVAL_SPLITS) -> DataFrame:
    """``results`` with exactly one row per split: one that is missing has 0 in ``counts`` and null elsewhere."""
    fixed = results.sparkSession.createDataFrame([(s,) for s in splits], "split string")
    return fixed.join(results, "split", "left").fillna(0, list(counts)).select(results.columns)
