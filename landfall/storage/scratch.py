"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing an intermediate result truncates its lineage, protects it from executor loss, and gives Spark
accurate size statistics for downstream joins.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from landfall.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame materialized by this process to its folder. ``release`` only ever deletes these folders.
_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

_temporary_tables: ContextVar[list[DataFrame]] = ContextVar("temporary tables")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="landfall-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = f"{_get_checkpoint_dir(spark)}/landfall-{purpose}-{uuid4().hex}"
    fs, hadoop_path = files.get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the table's path under ``output_dir``, or under a new scratch folder if none is given."""
    return f"{output_dir or create_scratch_folder(spark, 'output')}/{name}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the rows to a scratch Parquet table and return a DataFrame that reads from it."""
    folder = create_scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(f"{folder}/rows", partitionBy=partition_by)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder}/rows"
    )
    _materialized_folders[materialized_df] = folder
    _temporary_tables.get([]).append(materialized_df)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards.

    Any other DataFrame is ignored.
    """
    for table in tables:
        if folder := _materialized_folders.pop(table, None):
            fs, hadoop_path = files.get_fs_and_path(table.sparkSession, folder)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Release all tables materialized inside the block when it exits."""
    tables: list[DataFrame] = []
    token = _temporary_tables.set(tables)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        release(*tables)


def observe_metrics(rows: DataFrame, **measures: str) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the next action, avoiding a second scan."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
        ),
        observation,
    )


def materialize_and_measure(
    rows: DataFrame, partition_by: str | None = None, **measures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and also return the named aggregate metrics observed during the write."""
    rows, observation = observe_metrics(rows, **measures)
    return materialize(rows, partition_by), observation.get
