"""Collect Spark job and stage metrics for a block of code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

# Approximate upper bound on the size of the metrics that each task reports to the driver.
TASK_REPORT_BYTES = 20_000


@dataclass
class JobMetrics:
    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_to_driver: int = 0


def get_next_job_id(spark) -> int:
    return spark._jsc.sc().dagScheduler().numTotalJobs()


def collect_job_metrics(spark, job_ids: range) -> JobMetrics:
    jvm_sc = spark._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = filter(None, map(spark.sparkContext.statusTracker().getJobInfo, job_ids))
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in {s for job in jobs for s in job.stageIds}
    ]
    return JobMetrics(
        len(job_ids),
        sum(stage.inputRecords() for stage in stages),
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(
            max(0, stage.resultSize() - TASK_REPORT_BYTES * stage.numTasks())
            for stage in stages
        ),
    )


@contextmanager
def measured(spark) -> Iterator[JobMetrics]:
    """Measure the Spark jobs run in the block. The yielded metrics are populated when the block exits."""
    first_job_id = get_next_job_id(spark)
    metrics = JobMetrics()
    yield metrics
    vars(metrics).update(
        vars(collect_job_metrics(spark, range(first_job_id, get_next_job_id(spark))))
    )
