"""How an iterative solver reads its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

TASKS_PER_CORE = 2


def solver_rows(rows: DataFrame) -> DataFrame:
    """``rows`` in at most ``TASKS_PER_CORE`` partitions per core, merged without a shuffle.

    A solver runs a job per iteration, and each task of it reports to Spark's driver. The number of tasks
    therefore follows the cores: a larger table makes them longer, not more.
    """
    return rows.coalesce(TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism)
