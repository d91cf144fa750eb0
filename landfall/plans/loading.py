"""Monthly file ingestion: profiling, incremental loads and single-file reloads."""

import logging

from pyspark.sql import DataFrame, SparkSession

from landfall.operators.grouping import summarise
from landfall.operators.partitioning import repartition_by_size
from landfall.plans.warehouse import Warehouse
from landfall.sources import Source, open_source
from landfall.sources.lookups import Lookups
from landfall.star.arrivals import arrivals_dimension, typed_arrivals

log = logging.getLogger(__name__)


def scan_monthly_files(spark: SparkSession, data: str | Source) -> DataFrame:
    """Profile each monthly file: row count, distinct ids, non-null state and gender counts, and arrival date range."""
    arrivals = typed_arrivals(open_source(spark, data).arrivals())
    return summarise(
        repartition_by_size(arrivals, "file_month", "id", row_count=arrivals.count()),
        ["file_month"],
        row_count="count(*)",
        distinct_ids="count(DISTINCT id)",
        with_state="count(state_code)",
        with_gender="count(gender)",
        first_arrival="min(arrival_date)",
        last_arrival="max(arrival_date)",
    )


class ArrivalsLoader:
    """Loads monthly files into a warehouse's arrivals dimension and tracks which are complete.

    Each file maps to one partition and is marked as loaded only after that partition is written. An interrupted load
    is therefore safe to resume: it skips completed files and overwrites any partially written partition.
    """

    def __init__(self, warehouse: Warehouse, lookups: Lookups, strict: bool = False):
        self.warehouse = warehouse
        self.table = warehouse.arrivals
        self.lookups = lookups
        self.strict = strict

    def mark_finished(self, file_month: int) -> None:
        self.warehouse.mark_loaded(file_month)
        log.info("Loaded file %d into %s", file_month, self.table.path)

    def load(self, source: Source) -> list[int]:
        """Load the source's pending files in ascending month order and return their months."""
        pending_months = sorted(
            set(source.file_months()) - set(self.warehouse.loaded_files())
        )
        for month in pending_months:
            self.table.write_partition(
                month,
                arrivals_dimension(source.delivery(month), self.lookups, self.strict),
            )
            self.mark_finished(month)
        return pending_months

    def replace(self, file_month: int, delivery: DataFrame) -> None:
        """Overwrite one file's partition with a corrected delivery. No other file is read."""
        delivery = delivery.drop("file_month").selectExpr(
            "*", f"{file_month:d} AS file_month"
        )
        self.table.replace_partition(
            file_month, arrivals_dimension(delivery, self.lookups, self.strict)
        )
        self.mark_finished(file_month)


def resume_arrivals_load(
    spark: SparkSession,
    data: str | Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load pending files into the arrivals dimension and return its row and distinct id counts per file and month."""
    source = open_source(spark, data)
    loader = ArrivalsLoader(Warehouse(spark, output_dir), source.lookups, strict)
    loader.load(source)
    return summarise(
        loader.table.read_or_empty(),
        ["file_month", "year", "month"],
        row_count="count(*)",
        distinct_ids="count(DISTINCT id)",
    )


def reload_arrivals_month(
    spark: SparkSession,
    data: str | Source,
    output_dir: str,
    file_month: int,
    strict: bool = False,
) -> DataFrame:
    """Overwrite one file's partition of the arrivals dimension with the current version of that file in ``data``.

    Late-arriving rows for the same month from other files are preserved. Returns the output of ``summarise_reload``.
    """
    source = open_source(spark, data)
    warehouse = Warehouse(spark, output_dir)
    ArrivalsLoader(warehouse, source.lookups, strict).replace(
        file_month, source.delivery(file_month)
    )
    return summarise_reload(warehouse, file_month)


def summarise_reload(warehouse: Warehouse, file_month: int) -> DataFrame:
    """Count stored arrivals per month and state, both in total and from the reloaded file."""
    return summarise(
        warehouse.arrivals.read(),
        ["year", "month", "state_code"],
        row_count="count(*)",
        reloaded_rows=f"count_if(file_month = {file_month:d})",
    )
