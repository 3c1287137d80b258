"""Helpers for collecting Spark input and shuffle record counts."""

import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class TaskMetrics(NamedTuple):
    """Task metrics summed across all Spark jobs triggered by an action."""

    rows_read: int
    rows_shuffled: int


def run_with_metrics(
    spark: SparkSession, action: Callable[[], Any]
) -> tuple[Any, TaskMetrics]:
    """Call `action` and return its result and aggregated task metrics."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = action()
    finally:
        sc.removeJobTag(tag)
    tracker = sc.statusTracker()
    scala_context = sc._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, scala_context.statusTracker().getJobIdsForTag(tag))
    # Long-running sessions evict skipped stages immediately. They ran no tasks, so they are safe to ignore.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    stages = [
        scala_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return result, TaskMetrics(
        sum(s.inputRecords() for s in stages),
        sum(s.shuffleWriteRecords() for s in stages),
    )
