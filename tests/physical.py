"""Helpers for inspecting Spark physical plans and stage metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class StageMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    rows_written: int
    memory: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Capture stage metrics for jobs run in the ``with`` block. The yielded list is filled on exit, in stage order."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Jobs also list skipped stages, which are soon evicted from the status store in a long session.
    executed_ids = [
        info.stageId
        for info in map(tracker.getStageInfo, sorted(stage_ids))
        if info and info.numCompletedTasks
    ]
    for attempt in map(store.lastStageAttempt, executed_ids):
        metrics.append(
            StageMetrics(
                attempt.inputRecords(),
                attempt.shuffleWriteRecords(),
                attempt.outputRecords(),
                attempt.peakExecutionMemory(),
            )
        )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return get_physical_plan(df).count(" Exchange ")


def shuffled_columns(df: DataFrame) -> list[str]:
    """Return the column names of the last shuffle in a plan without joins. AQE must be disabled."""
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return list(node.schema().fieldNames())


def max_generated_method_size(df: DataFrame) -> int:
    """Return the largest generated method's bytecode size in bytes. Disable AQE or run the query first."""
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(
        (
            stages.apply(index)._3().maxMethodCodeSize()
            for index in range(stages.size())
        ),
        default=0,
    )
