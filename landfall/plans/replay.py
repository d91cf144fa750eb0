"""Reprocessing of quarantined arrivals after normalising their invalid codes."""

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.grouping import with_columns
from landfall.operators.joins import join_null_safe
from landfall.plans.warehouse import Warehouse
from landfall.quality.arrival_audits import QUARANTINE_SCHEMA
from landfall.sources import Source, open_source
from landfall.sources.lookups import Lookups
from landfall.sources.schemas import RAW_ARRIVALS_SCHEMA
from landfall.star.arrivals import (
    ARRIVALS_DIMENSION_SCHEMA,
    arrivals_dimension,
    typed_arrivals,
)
from landfall.storage import files
from landfall.storage.tables import ParquetTable

# Recovered rows are stored alongside the dimension's other rows, in files with this name prefix.
_RECOVERED_FILE_PREFIX = "recovered-"

_CODE_COLUMNS = ("state_code", "port_code")


def replay_quarantined_arrivals(
    spark: SparkSession, data: str | Source, warehouse_dir: str
) -> DataFrame:
    """Move quarantined rows to the arrivals dimension if trimming and uppercasing unknown codes makes them valid.

    ``warehouse_dir`` must contain the dimension and the output of ``quarantine_dropped_arrivals``. Only the lookups
    are read from ``data``. Other rows stay quarantined, unchanged. Returns all rows recovered so far, as stored.

    Only records not added by an earlier replay are appended, and the quarantine is replaced afterwards, so a replay
    is idempotent and safe to interrupt. Each replaced quarantine is archived in ``replayed_quarantines`` to preserve
    the original values of the recovered rows.
    """
    lookups = open_source(spark, data).lookups
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.require("arrivals")
    quarantine = ParquetTable(spark, f"{warehouse_dir}/quarantine", QUARANTINE_SCHEMA)
    staged_quarantine = ParquetTable(
        spark, f"{warehouse_dir}/_replay/quarantine", QUARANTINE_SCHEMA
    )
    if files.exists(spark, staged_quarantine.path) and not files.exists(
        spark, quarantine.path
    ):
        files.move(spark, staged_quarantine.path, quarantine.path)

    revalidated = _with_corrections(quarantine.read(), lookups)
    recoverable = with_columns(
        revalidated.where("passes"), i94addr="state_code", i94port="port_code"
    )
    if not recoverable.isEmpty():
        _append_missing_rows(
            warehouse,
            arrivals_dimension(recoverable.select(RAW_ARRIVALS_SCHEMA.names), lookups),
        )
        staged_quarantine.overwrite(revalidated.where("NOT passes"))
        archive_dir = f"{warehouse_dir}/replayed_quarantines"
        files.move(
            spark,
            quarantine.path,
            f"{archive_dir}/replay={len(files.list_names(spark, archive_dir)) + 1}",
        )
        files.move(spark, staged_quarantine.path, quarantine.path)
    return _read_recovered_rows(warehouse)


def _with_corrections(raw_arrivals: DataFrame, lookups: Lookups) -> DataFrame:
    """Add normalised ``state_code`` and ``port_code``, and a ``passes`` flag for rows that then pass cleaning."""
    flagged = lookups.mark_listed(typed_arrivals(raw_arrivals), *_CODE_COLUMNS)
    normalised = with_columns(
        flagged,
        **{
            name: f"if({name}_listed, {name}, upper(trim({name})))"
            for name in _CODE_COLUMNS
        },
    )
    revalidated = lookups.mark_listed(
        normalised.drop(*(f"{name}_listed" for name in _CODE_COLUMNS)), *_CODE_COLUMNS
    )
    return with_columns(
        revalidated,
        passes="origin_code IS NOT NULL AND state_code_listed AND port_code_listed",
    )


def _read_recovered_rows(warehouse: Warehouse) -> DataFrame:
    reader = warehouse.spark.read.schema(ARRIVALS_DIMENSION_SCHEMA)
    return reader.parquet(
        warehouse.arrivals.path, pathGlobFilter=f"{_RECOVERED_FILE_PREFIX}*"
    )


def _append_missing_rows(warehouse: Warehouse, df: DataFrame) -> None:
    """Stage rows missing from the dimension, then move them in file by file. Duplicates of a record share a file."""
    join_keys = ["file_month", "id"]
    staged = ParquetTable(
        warehouse.spark,
        f"{warehouse.folder}/_replay/arrivals",
        ARRIVALS_DIMENSION_SCHEMA,
        "file_month",
    )
    staged.overwrite(
        join_null_safe(
            df, _read_recovered_rows(warehouse).select(join_keys), join_keys, "anti"
        ).repartition(*join_keys)
    )
    for month in staged.partitions():
        for name in staged.file_names(month):
            target_path = f"{warehouse.arrivals.partition_path(month)}/{_RECOVERED_FILE_PREFIX}{name}"
            files.move(
                warehouse.spark, f"{staged.partition_path(month)}/{name}", target_path
            )
