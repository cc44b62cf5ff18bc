"""Collect Spark stage metrics for a block of code."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with ``rows_read`` and ``bytes_shuffled`` for the block's jobs."""
    metrics = Counter()
    job_tag = uuid.uuid4().hex
    jvm_context = spark.sparkContext._jsc.sc()
    spark.sparkContext.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        spark.sparkContext.removeJobTag(job_tag)
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(job_tag),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
        )
