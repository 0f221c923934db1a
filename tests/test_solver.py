"""How the models' solvers spread their work."""

from __future__ import annotations

import pytest

from sentrel.operators.hashed import fit_hashed
from sentrel.operators.solver import TASKS_PER_CORE
from sentrel.plans.context_model import fit_context


@pytest.mark.parametrize("fit", [fit_hashed, fit_context])
def test_iterations_have_no_more_tasks_when_the_table_has_more_partitions(spark, fit):
    context = spark.sparkContext
    most = TASKS_PER_CORE * context.defaultParallelism
    rows = [("cat", f"cat {i % 7} runs", f"cat {i % 5} sleeps far away", i % 3 % 2) for i in range(200)]
    train = spark.createDataFrame(rows, "word string, sentence1 string, sentence2 string, label long").repartition(5 * most)
    context.setJobGroup(fit.__name__, "fit a model")
    try:
        fit(train)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup(fit.__name__)))  # the solver's last iteration
    assert max(tracker.getStageInfo(stage).numTasks for stage in last.stageIds) <= most
