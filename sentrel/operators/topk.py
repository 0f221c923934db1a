"""Top-k rows per group.

``row_number() <= k`` over a window lets Spark insert a partial group limit
before the shuffle (WindowGroupLimit), so each task forwards at most ``k``
rows per group and the final ranking sees ``k`` rows per input partition,
however large or skewed a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))
