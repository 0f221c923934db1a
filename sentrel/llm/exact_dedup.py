"""Exact duplicates: texts that are equal once white space is removed.

Frequent texts and rare texts take different routes. A Misra-Gries sketch
finds the digests that may be frequent; an exact aggregation over those few
gives the row that stays for each, and this small table is broadcast. Copies of
a frequent text are thus settled where they lie and never meet in one task. All
other digests go through an ordinary shuffle, where groups are small.

A null text counts as empty. Empty and all-white-space texts are equal to each
other. The longest original text stays, then the smallest id; a null id comes
last, and of rows that agree in both one arbitrary row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentrel.llm.storage import documents, written

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (lowercase hex) of the text without white space."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def _rank(n_chars: Column, doc_id: Column, row: Column) -> Column:
    """Sort key of the rows of a group; the smallest stays."""
    return F.struct((-n_chars).alias("fewer"), doc_id.isNull().alias("no_id"),
                    doc_id.alias("id"), row.alias("row"))


def frequent_winners(digests: DataFrame, tracked: int = 10_000, least: int = 100) -> DataFrame:
    """For each frequent digest, ``digest, best, n``: the rank of the row that stays and the count.

    ``digests`` has ``digest`` and ``rank``. The sketch tracks ``tracked``
    digests, so it cannot miss one that makes up more than about ``2/tracked`` of the
    rows; the result has at most ``tracked`` rows whatever the input.
    """
    sketch = digests.agg(F.expr(f"approx_top_k(digest, {tracked // 2}, {tracked})").alias("top"))
    maybe = (sketch.select(F.inline("top")).where(F.col("count") >= least)
             .select(F.col("item").alias("digest")))
    exact = (digests.join(F.broadcast(maybe), "digest")
             .groupBy("digest").agg(F.min("rank").alias("best"), F.count("*").alias("n")))
    return written(exact, "frequent-texts")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = written(
        docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"),
                    F.length(text).alias("n_chars"), F.monotonically_increasing_id().alias("row")),
        "text-digests",
    ).select("doc_id", "digest", "row", _rank(F.col("n_chars"), F.col("doc_id"), F.col("row")).alias("rank"))
    winners = frequent_winners(digests)
    frequent = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rare = (digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
            .withColumns({"best": F.min("rank").over(group), "n": F.count("*").over(group)}))
    return frequent.unionByName(rare).select(
        "doc_id", F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns.

    Copies of frequent texts are dropped before the shuffle, so that one of
    their rows moves instead of all.
    """
    rows = docs.select(
        F.struct("*").alias("doc"), text_digest(F.col(text_col)).alias("digest"),
        _rank(F.length(F.coalesce(F.col(text_col), F.lit(""))), F.col(id_col), F.lit(0)).alias("rank"))
    winners = frequent_winners(rows.select("digest", "rank"))
    left = (rows.join(F.broadcast(winners), "digest", "left")
            .where(F.col("best").isNull() | (F.col("rank") == F.col("best"))))
    first = F.row_number().over(Window.partitionBy("digest").orderBy("rank"))
    return left.withColumn("nth", first).where("nth = 1").select("doc.*")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_duplicates(documents(spark, data_dir))
