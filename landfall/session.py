"""Spark session setup and concurrent job execution."""

import io
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from landfall.storage import files
from landfall.storage.scratch import create_scratch_folder

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_PACKAGE_DIR = Path(__file__).parent
_contexts_with_package: WeakSet[SparkContext] = WeakSet()
_ship_package_lock = Lock()


def create_session(
    app_name: str = "landfall", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors. No-op if it was already shipped or submitted as an archive."""
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{create_scratch_folder(spark, 'code')}/landfall-modules.zip"
        files.create_file_atomically(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.to_uri(spark, path))
        _contexts_with_package.add(spark.sparkContext)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``df`` bound to a cloned session with ``settings`` applied, so concurrent jobs are unaffected."""
    spark = df.sparkSession
    # A new session would lose settings applied since startup, and not all of them can be set again.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    view_name = f"landfall_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently, so that small jobs can use the cores a large one leaves idle.

    Returns results in submission order. If a job fails, its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
