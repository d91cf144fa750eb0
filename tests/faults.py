"""Fault injection for the cluster failures that a local Spark session can simulate."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.02


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output once per job.

    This forces the stages that wrote it to be retried, which exposes jobs with nondeterministic results.
    Fails if no stage was retried, since the block would then not have tested recovery.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    faulted_job_ids, stop_event = set(), Event()

    def inject_faults() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            if new_job_ids := set(tracker.getActiveJobsIds()) - faulted_job_ids:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                faulted_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_faults)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    stage_ids = {
        stage
        for job in filter(None, map(tracker.getJobInfo, faulted_job_ids))
        for stage in job.stageIds
    }
    assert any(
        stage.currentAttemptId > 0
        for stage in filter(None, map(tracker.getStageInfo, stage_ids))
    )
