"""Running totals over an order that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentrel.llm.storage import written


def running_totals(rows: DataFrame, group: str, by: list[str], amount: Column) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the earlier rows of the same ``group``, in the order of ``by``.

    Rows are dealt out by range, so a group of any size is spread over many tasks; each range then starts
    from the totals of those before it. ``group`` must not be null. Rows that tie in ``by`` come in any order.
    """
    dealt = rows.withColumn("amount", amount.cast("bigint")).repartitionByRange(group, *by)
    dealt = written(dealt.withColumn("part", F.spark_partition_id()), "ranges")
    parts = dealt.groupBy(group, "part").agg(F.sum("amount").alias("total"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, "part").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    return (dealt.withColumn("before", F.coalesce(F.sum("amount").over(within), F.lit(0)))
            .join(parts, [group, "part"])
            .withColumn("before", F.col("before") + F.col("first")).drop("amount", "part", "first"))
