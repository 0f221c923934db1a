"""Connected components of links between ids, by alternating star contractions.

Each pass ties the neighbours of an id to the smallest id among them. Long
chains shrink by a constant factor per pass, and no id's neighbours are ever
gathered in one place: only their minimum is, which Spark aggregates before it
shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentrel.sources.tables import written


def _large_star(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of each id to the smallest id around it."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    return both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each id and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    across = (links.join(least, "node").where("root > least")
              .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return across.unionByName(least.select("node", F.col("least").alias("root"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked id that is not the smallest of its component.

    ``links`` has two columns of ids. Repeated links, either order and links of an id
    to itself are fine; null ids are ignored.
    """
    a, b = links.columns
    now = written(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    mark = None
    while True:
        now = written(_small_star(_large_star(now)), "links")
        last, mark = mark, now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == last or not mark[0]:
            return now
