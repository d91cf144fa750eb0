"""Collect a job's task metrics from the Spark event log."""

import json
from collections.abc import Callable
from pathlib import Path
from tempfile import mkdtemp
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class PeakTaskMetrics(NamedTuple):
    memory_bytes: int
    shuffled_rows: int
    spilled_bytes: int
    # Peak on-heap execution memory. Unlike ``memory_bytes``, this includes fallback sorts in writers and aggregates.
    claimed_bytes: int


def measure_peak_task_metrics(
    spark: SparkSession, tmp_dir: Path, job: Callable[[], Any]
) -> PeakTaskMetrics:
    """Run the job and return the per-task maximums for execution memory, shuffle records read and disk spill."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    log_dir = Path(mkdtemp(dir=tmp_dir))
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return PeakTaskMetrics(
        max(metrics["Peak Execution Memory"] for metrics in task_metrics),
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        ),
        max(metrics["Disk Bytes Spilled"] for metrics in task_metrics),
        max(metrics["Peak On Heap Execution Memory"] for metrics in task_metrics),
    )
