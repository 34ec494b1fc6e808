"""Simulate worker loss for jobs running in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Invalidate all shuffle output once per job, while its final stage is partially complete.

    The scheduler is told that the worker holding the output was removed, forcing recomputation.
    Yields the ids of the affected jobs.
    """
    scala_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = scala_context.env().blockManager().shuffleServerId().host()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_failures() -> None:
        while not stop_event.wait(0.01):
            for job_id in set(tracker.getActiveJobsIds()) - affected_job_ids:
                *upstream_stage_ids, final_stage_id = sorted(
                    tracker.getJobInfo(job_id).stageIds
                ) or [None]
                stage = upstream_stage_ids and tracker.getStageInfo(final_stage_id)
                if stage and 0 < stage.numCompletedTasks < stage.numTasks:
                    scala_context.dagScheduler().workerRemoved(
                        "worker", host, "lost on purpose"
                    )
                    affected_job_ids.add(job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()
