"""Bounded-memory summaries.

Heavy hitters use the Misra-Gries summary: each task keeps at most
``capacity`` counters over its share of the values, undercounting any value
by at most ``n_task / (capacity + 1)``.  Summing the task summaries per value
keeps the total undercount below ``n / (capacity + 1)``, so with
``capacity = 1999`` every estimate is within 0.0005 of the true share.
Summaries are merged with an ordinary partial aggregation; no task ever holds
more than ``capacity`` counters plus one batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The summary function runs in Python workers; ship it by value so workers
# need only pandas, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_CAPACITY = 1999


def _misra_gries(batches: Iterator[pd.DataFrame], capacity: int) -> Iterator[pd.DataFrame]:
    counters: dict[str, int] = {}
    total = 0
    for batch in batches:
        values = batch["value"]
        total += len(values)
        for value, n in values.value_counts(sort=False, dropna=False).items():
            counters[value] = counters.get(value, 0) + int(n)
        if len(counters) > capacity:
            # Merge step: subtract the (capacity+1)-th largest count from all counters.
            cut = sorted(counters.values(), reverse=True)[capacity]
            counters = {k: c - cut for k, c in counters.items() if c > cut}
    yield pd.DataFrame({"value": list(counters.keys()) + [None],
                        "count": list(counters.values()) + [0],
                        "seen": [0] * len(counters) + [total]})


def heavy_hitters(values: DataFrame, min_share: float, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Values (column ``value``, no nulls) making up at least about ``min_share`` of all rows.

    Returns ``value, share`` for every value whose estimated share is at least
    ``min_share - 1/(capacity+1)``; estimates never exceed the true share and
    fall short of it by at most ``1/(capacity+1)``.
    """
    summaries = values.select("value").mapInPandas(
        lambda it: _misra_gries(it, capacity), "value string, count long, seen long")
    merged = (summaries.groupBy("value").agg(F.sum("count").alias("count"),
                                             F.sum("seen").alias("seen"))
              .checkpoint())
    total = merged.filter(F.col("value").isNull()).first()["seen"] or 0
    slack = 1.0 / (capacity + 1)
    if total == 0:
        return merged.filter(F.lit(False)).select("value", F.lit(0.0).alias("share"))
    est = merged.filter(F.col("value").isNotNull()).select(
        "value", (F.col("count") / F.lit(float(total))).alias("share"))
    return est.filter(F.col("share") >= F.lit(min_share - slack))
