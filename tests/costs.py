"""Collect shuffle and memory metrics for the Spark jobs run in a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class Cost:
    """Shuffle write size and peak execution memory in bytes, summed over all tasks."""

    shuffled: int = 0
    memory: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[Cost]:
    """Yield a `Cost` that is populated with the metrics of the block's jobs on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    cost = Cost()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield cost
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # A busy session evicts skipped stages from the status store immediately.
        if tracker.getStageInfo(stage_id):
            metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            cost.shuffled += metrics.shuffleWriteBytes()
            cost.memory += metrics.peakExecutionMemory()
