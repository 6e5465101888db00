"""Helpers for reading task and shuffle metrics per stage from Spark's status store."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    tasks: int
    rows_received: int
    rows_shuffled: int


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[StageMetrics]:
    """Run `action` and return metrics for each stage it executed."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [
        StageMetrics(
            stage.numCompleteTasks(),
            stage.shuffleReadRecords(),
            stage.shuffleWriteRecords(),
        )
        for stage in map(store.lastStageAttempt, stage_ids)
        if stage.numCompleteTasks()
    ]


def rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records written."""
    return sum(stage.rows_shuffled for stage in collect_stage_metrics(spark, action))
