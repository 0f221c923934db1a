"""Mixing sources to target weights: how much of each source a training run reads, and in which shard.

Every source is a stream of words, its documents in random order, cut into blocks of equal length. A source that
has to give more than it holds is read again, at most ``REPEATS`` times. Its quota is then an exact number
of blocks, the last one cut short so that the target is met to the word.

A tree deals the quotas out to shards: each node halves its range of shards and draws from a
multivariate hypergeometric distribution how many blocks of each source go left. Every shard so gets
the mix that a full shuffle of all blocks would give it, though no task ever holds more than one row per source
or the blocks of one shard. A source's blocks are drawn in permuted order, without overlap between shards,
and within a shard the pieces of documents are shuffled.

All draws depend on ``seed`` and on the rows alone, so a new run gives the same mix. A null source is one of
its own and comes last. A document without words takes no part; rows that share an id are separate documents. An
empty table gives an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentrel.llm.order import running_totals
from sentrel.llm.storage import documents, written

# Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (1, 2, 3)
# How many times a source may be read at most.
REPEATS = 3
BLOCK_WORDS = 1 << 15
SHARD_BLOCKS = 128
# Shards that one task of the tree splits a range into.
FAN_OUT = 256


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.translate(marks, " \t\n\x0b\f\r", "")).cast("bigint")


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to ``source, source_size``: its share of all words by weight.

    No target exceeds ``repeats`` times the source's size; what is left over goes to the others by weight.
    """
    place = running_totals(sources.withColumn("all", F.lit(0)), "all", ["source"], F.lit(1))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("before") % len(weights) + 1).cast("int"))
    rows = written(place.select("source", "source_size", weight.cast("double").alias("weight"),
                                (F.col("source_size") * repeats).cast("double").alias("most")), "sources")
    level, full = 0.0, None
    while True:
        capped = F.col("weight") * level > F.col("most")
        size, most, weight, now = rows.agg(
            F.sum("source_size"), F.sum(F.when(capped, F.col("most")).otherwise(0)),
            F.sum(F.when(capped, 0).otherwise(F.col("weight"))), F.count_if(capped)).first()
        if now == full or not weight:  # no further source is full
            return rows.select("source", "source_size", F.least(F.col("weight") * level, "most").alias("target"))
        level, full = (size - most) / weight, now


def _split(counts: np.ndarray, first: int, last: int, total: int, shards: int, parts: int,
           seed: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Cut shards ``first`` to ``last`` into up to ``parts`` ranges and draw how many blocks of each source go where."""
    if last - first == 1 or parts == 1:
        yield first, last, counts
        return
    middle = (first + last) // 2
    room = total * middle // shards - total * first // shards
    draw = np.random.default_rng([seed, first, last])
    left = draw.multivariate_hypergeometric(counts, room, method="marginals")
    yield from _split(left, first, middle, total, shards, parts // 2, seed)
    yield from _split(counts - left, middle, last, total, shards, parts // 2, seed)


def shard_quotas(quotas: DataFrame, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """``source, shard, first, blocks``: how many blocks of each source a shard takes, from which draw on.

    ``quotas`` has ``source, blocks``. Shards differ in size by one block at most.
    """
    total = quotas.agg(F.sum("blocks")).first()[0] or 0
    shards = max(1, math.ceil(total / shard_blocks))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source")
        out = []
        for first, last, counts in _split(rows["blocks"].to_numpy(), int(rows["low"].iloc[0]), int(rows["high"].iloc[0]),
                                          total, shards, FAN_OUT, seed):
            some = counts > 0
            out.append(pd.DataFrame({"source": rows["source"][some], "low": first, "high": last, "blocks": counts[some]}))
        return pd.concat(out)

    ranges = quotas.where("blocks > 0").select("source", F.lit(0).cast("bigint").alias("low"),
                                               F.lit(shards).cast("bigint").alias("high"), "blocks")
    width = shards
    while width > 1:
        ranges = ranges.groupBy("low", "high").applyInPandas(split, "source string, low bigint, high bigint, blocks bigint")
        width = math.ceil(width / FAN_OUT)
    before = Window.partitionBy("source").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    return written(ranges, "shard-quotas").select(
        "source", F.col("low").alias("shard"), F.coalesce(F.sum("blocks").over(before), F.lit(0)).alias("first"), "blocks")


def _stride(blocks: pd.Series) -> pd.Series:
    """For each number of blocks a step that visits them all, each once, far from its neighbours."""
    def step(n: int) -> int:
        at = max(1, int(n * 0.618))
        while math.gcd(at, n) > 1:
            at += 1
        return at

    return blocks.map(step)


def _draws(sources: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """``source, block, draw, shard, begin, end``: the words of a source's stream that each drawn block covers."""
    stride = F.pandas_udf(_stride, "bigint")
    words = F.round("target").cast("bigint")
    plan = sources.where("source_size > 0").withColumn("words", words).selectExpr(
        "source", "source_size", f"ceil(source_size / {block_words}) AS per_round", "words div source_size AS rounds",
        "words % source_size AS rest").withColumn(
        "blocks", F.expr(f"rounds * per_round + ceil(rest / {block_words})"))
    plan = written(plan.where("blocks > 0").withColumn("stride", stride("blocks")), "source-quotas")
    quotas = shard_quotas(plan.select("source", "blocks"), shard_blocks, seed)
    drawn = quotas.select("source", "shard", F.explode(F.expr("sequence(first, first + blocks - 1)")).alias("nth"))
    return (drawn.join(plan, "source").withColumn("draw", F.expr("nth * stride % blocks"))
            .selectExpr("source", "draw % per_round AS block", "draw", "shard", f"(draw % per_round) * {block_words} AS begin",
                        f"least((draw % per_round + 1) * {block_words}, "
                        "if(draw div per_round < rounds, source_size, rest)) AS end"))


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
        seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The documents with their source's target, and the pieces of them that the mix takes.

    The first table has ``doc_id, source, size, source_size, target, begin``. The second has ``shard, position,
    source, begin, start, length``: piece after piece of each shard, a piece being ``length`` words from the word
    ``start`` of the document that ``source`` and ``begin`` name.
    """
    name = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))  # null comes last
    rows = docs.select("doc_id", name.alias("source"), word_count(F.col("text")).alias("size"))
    rows = rows.withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
    stream = written(running_totals(rows, "source", ["order", "doc_id", "size"], F.col("size"))
                     .withColumnRenamed("before", "begin"), "source-streams")
    sources = written(targets(stream.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")

    blocks = F.expr(f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})")
    parts = stream.where("size > 0").select("source", "size", F.col("begin").alias("from"), F.explode(blocks).alias("block"))
    pieces = (parts.join(_draws(sources, block_words, shard_blocks, seed), ["source", "block"])
              .selectExpr("shard", "draw", "source", "from AS begin", "greatest(begin, from) - from AS start",
                          "least(end, from + size) - greatest(begin, from) AS length").where("length > 0"))
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64("source", "draw", "begin", F.lit(seed)), "source", "draw", "begin")
    pieces = written(pieces.withColumn("position", F.row_number().over(shuffled) - 1).select(
        "shard", "position", "source", "begin", "start", "length"), "mix")
    return stream.join(sources, "source").select("doc_id", "source", "size", "source_size", "target", "begin"), pieces


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted, in how many pieces."""
    docs, pieces = mix(documents(spark, data_dir))
    taken = pieces.groupBy("source", "begin").agg(F.sum("length").alias("taken"), F.count("*").alias("pieces"))
    some = F.col("size") > 0  # a document without words begins where the next one does
    return docs.join(taken, ["source", "begin"], "left").select(
        "doc_id", "size", "source_size", "target", *(
            F.when(some, F.coalesce(c, F.lit(0))).otherwise(0).alias(c) for c in ("taken", "pieces")))
