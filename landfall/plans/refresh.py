"""Incremental refresh jobs for stored tables.

Each job is idempotent and processes only data that is new to its output directory. Reruns and interrupted runs
never double-count records.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.period import FILE_YEAR
from landfall.plans.current_entries import CurrentEntries
from landfall.plans.dashboard import Dashboard
from landfall.plans.monthly_fact import MonthlyFact
from landfall.plans.warehouse import Warehouse
from landfall.session import run_concurrently
from landfall.sources import Source
from landfall.star.dataset import Dataset
from landfall.storage.scratch import resolve_output_path, temporary_tables

# Cutoff dates for the year-end runs: a backfill, two daily runs, and a final run for all remaining records.
YEAR_END_RUNS = (
    date(FILE_YEAR, 12, 28),
    date(FILE_YEAR, 12, 29),
    date(FILE_YEAR, 12, 30),
    date.max,
)

_SMALL_DIMENSIONS = ("airports", "demographics")


def refresh_fact_monthly(
    spark: SparkSession,
    data: str | Source,
    output_dir: str | None = None,
    corrected_files: Iterable[int] = (),
) -> DataFrame:
    """Load new monthly files into a warehouse and refresh the fact table, including late-arriving rows.

    Previously loaded files are skipped unless listed in ``corrected_files``, in which case their data is overwritten.
    The airports and demographics dimensions are built only if missing. A new fact version is stored for each file.
    The latest is returned and also written to the warehouse fact table, which checks and views read.
    """
    dataset = Dataset(spark, data)
    warehouse = Warehouse(spark, output_dir)
    builders = warehouse.dimension_builds(dataset)
    skipped_files = set(warehouse.loaded_files()) - set(corrected_files)
    run_concurrently(
        spark,
        partial(warehouse.store_arrivals, dataset, skipped_files=skipped_files),
        *(builders[name] for name in _SMALL_DIMENSIONS if not warehouse.has(name)),
    )
    with temporary_tables():
        return MonthlyFact(warehouse).publish()


def refresh_fact_after_dimension_change(
    spark: SparkSession, data: str | Source, warehouse_dir: str, dimension: str
) -> DataFrame:
    """Rebuild ``dimension`` (airports or demographics) from ``data`` and refresh the fact table to match.

    The fact table is derived from the counts that the monthly refresh maintains for all states. A state that gains
    its first profile or large airport therefore appears with all its arrivals, without rescanning them.
    """
    if dimension not in _SMALL_DIMENSIONS:
        raise ValueError(
            f"The dimension must be one of {_SMALL_DIMENSIONS}, not {dimension!r}"
        )
    warehouse = Warehouse(spark, warehouse_dir)
    warehouse.require("arrivals")
    warehouse.dimension_builds(Dataset(spark, data))[dimension]()
    with temporary_tables():
        return MonthlyFact(warehouse).publish()


def refresh_daily_dashboard(
    spark: SparkSession,
    data: str | Source,
    output_dir: str | None = None,
    filed_through: Iterable[date] = YEAR_END_RUNS,
) -> DataFrame:
    """Merge newly filed records into a stored table of arrivals per day and state.

    Runs once per cutoff date in ``filed_through``. Each run merges all unprocessed records filed by that date (with no
    lookback limit) or lacking a valid filing date. ``date.max`` merges all remaining records.
    """
    dashboard = Dashboard(spark, resolve_output_path(spark, output_dir, "dashboard"))
    dashboard.merge(Dataset(spark, data), sorted(set(filed_through)))
    return dashboard.table.read()


def upsert_refiled_arrivals(
    spark: SparkSession,
    data: str | Source,
    output_dir: str | None = None,
    compact: bool = False,
) -> DataFrame:
    """Upsert each new monthly file into a stored table of entries, keeping the latest record per entry.

    Rows without an admission number or an arrival date are set aside. Months with many amendments are compacted during
    the merge; ``compact`` also compacts all months afterwards. See ``CurrentEntries`` for the storage layout.
    """
    entries = CurrentEntries(
        spark, resolve_output_path(spark, output_dir, "current_entries")
    )
    entries.merge(Dataset(spark, data).all_arrivals())
    if compact:
        entries.compact()
    return entries.read()
