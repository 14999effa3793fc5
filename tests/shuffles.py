"""Capture shuffle write metrics for the Spark jobs run inside a ``with`` block."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with each stage's shuffle write record count."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    row_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield row_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    row_counts += [
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stages
    ]
