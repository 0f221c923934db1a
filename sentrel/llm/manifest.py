"""Merkle manifest: one digest for a whole dataset, and for every document the proof that it is part of it.

A document's leaf is the digest of its fields. The leaves of a language, by ascending id, are combined
run by run until one subroot remains; the subroots, by language, are combined to the root. Whoever knows the root can
then check one document without the others: its leaf, folded with the digests beside its path, must give
the root again.

The tree grows by joins. On each level, every node is joined with its siblings by their computed
positions, and the first node of each run emits the parent. No language is ever sorted or hashed by one task, and a
level is written before the next one starts. Proofs come from the top down, each level adding its siblings to the
path of the parent.

Null fields count as ``-``, which no value is written as. A null language is one of its own and comes first. Rows that
share an id are ordered by leaf. An empty table has an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentrel.llm.order import running_totals
from sentrel.llm.storage import documents, written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Nodes that share a parent.
ARITY = 2
# In a path, levels are separated by OUTER; HERE marks the node's own place among its siblings.
OUTER, HERE = ",", "."


def digest(value: Column) -> Column:
    """SHA-256 in lowercase hex."""
    return F.sha2(value, 256)


def leaf(fields: list[Column]) -> Column:
    """Digest of ``fields``, each with its length in bytes, so that no two rows are written alike."""
    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(F.concat(*map(framed, fields)))


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf ``start`` leads to along ``path``."""
    steps = F.filter(F.split(path, OUTER), lambda step: step != "")
    return F.aggregate(steps, start, lambda node, step: digest(F.replace(step, F.lit(HERE), node)))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf upwards and from left to right."""
    return digest(F.translate(path, OUTER + HERE, ""))


def _levels(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """The levels of all trees, leaves first: ``tree, at, n, node, beside`` with ``n`` nodes in the tree's level.

    ``nodes`` has ``tree, at, n, node``. ``beside`` holds the siblings, with a mark where the node itself goes; it is
    empty for the last node of a tree.
    """
    levels, widest = [], nodes.agg(F.max("n")).first()[0]
    while widest:
        slot, joined = F.col("at") % arity, nodes
        places = [F.when(slot == i, F.lit(HERE)) for i in range(arity)]
        for shift in range(1, arity):
            sibling = F.col("at").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("at") - slot + (slot + shift) % arity
            others = nodes.select("tree", F.col("at").alias("sibling"), F.col("node").alias(f"sibling_{shift}"))
            joined = joined.withColumn("sibling", sibling).join(others, ["tree", "sibling"], "left").drop("sibling")
            places = [F.when((slot + shift) % arity == i, F.col(f"sibling_{shift}")).otherwise(place)
                      for i, place in enumerate(places)]
        beside = F.when(F.col("n") > 1, F.concat_ws("", *places)).otherwise("")
        levels.append(written(joined.select("tree", "at", "n", "node", beside.alias("beside")), "tree-level"))
        nodes = levels[-1].where((F.col("at") % arity == 0) & (F.col("n") > 1)).select(
            "tree", F.expr(f"at div {arity}").alias("at"), F.expr(f"(n + {arity - 1}) div {arity}").alias("n"),
            digest(F.replace("beside", F.lit(HERE), F.col("node"))).alias("node"))
        widest = -(-widest // arity) if widest > 1 else 0
    return levels


def _paths(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """``tree, at, path`` for every leaf; ``tops`` has each ``tree`` and its ``path`` above the last node."""
    paths = None
    for level in reversed(levels):
        ends = level.where("n = 1").join(tops, "tree").select("tree", "at", "path")
        if paths is not None:
            above = paths.select("tree", F.col("at").alias("parent"), "path")
            inner = (level.where("n > 1").withColumn("parent", F.expr(f"at div {arity}"))
                     .join(above, ["tree", "parent"])
                     .select("tree", "at", F.concat("beside", F.lit(OUTER), "path").alias("path")))
            ends = inner.unionByName(ends)
        paths = ends
    return paths


def _counted(nodes: DataFrame, by: list[str]) -> DataFrame:
    """Add each node's place ``at`` in its ``tree`` and the tree's number of nodes ``n``."""
    placed = written(running_totals(nodes, "tree", by, F.lit(1)).withColumnRenamed("before", "at"), "leaves")
    return placed.join(placed.groupBy("tree").agg(F.count("*").alias("n")), "tree")


def manifest(docs: DataFrame, carry: tuple[str, ...] = (), arity: int = ARITY) -> DataFrame:
    """``doc_id, leaf, subroot, root, path`` for each document, and the columns named in ``carry``.

    ``fold(leaf, path)`` gives ``root``.
    """
    leaves = docs.select("doc_id", leaf([F.col(c) for c in FIELDS]).alias("node"), *carry,
                         F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"))  # null comes first
    leaves = written(_counted(leaves, ["doc_id", "node"]), "leaves")
    levels = _levels(leaves.select("tree", "at", "n", "node"), arity)
    subroots = leaves.where("false").select("tree", "node")
    for level in levels:
        subroots = subroots.unionByName(level.where("n = 1").select("tree", "node"))
    upper = _counted(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("lang"), "node"), ["lang"])
    upper = written(upper, "subroots")
    top_levels = _levels(upper.select("tree", "at", "n", "node"), arity)
    root = top_levels[-1].first()["node"] if top_levels else None
    tops = _paths(top_levels, upper.select("tree").distinct().withColumn("path", F.lit("")), arity) if top_levels else (
        upper.select("tree", "at", F.lit("").alias("path")))
    tops = written(upper.join(tops, ["tree", "at"]).select(F.col("lang").alias("tree"), "path", "node"), "subroot-paths")
    paths = _paths(levels, tops.select("tree", "path"), arity) if levels else leaves.select("tree", "at", "node").toDF(
        "tree", "at", "path")
    return (leaves.withColumnRenamed("node", "leaf").join(paths, ["tree", "at"])
            .join(tops.select("tree", F.col("node").alias("subroot")), "tree")
            .select("doc_id", "leaf", "subroot", F.lit(root).cast("string").alias("root"), "path", *carry))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents."""
    return manifest(documents(spark, data_dir))
