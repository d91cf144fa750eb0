"""Storage layout, build steps and data quality checks for the four star schema tables."""

import logging
from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.codes import is_one_of
from landfall.operators.grouping import summarise
from landfall.quality import checks
from landfall.session import run_concurrently, with_settings
from landfall.star.airports import AIRPORTS_DIMENSION_SCHEMA
from landfall.star.arrivals import ARRIVALS_DIMENSION_SCHEMA, count_arrivals
from landfall.star.dataset import Dataset
from landfall.star.demographics import DEMOGRAPHICS_DIMENSION_SCHEMA
from landfall.star.fact import COUNT_KEYS, FACT_SCHEMA, FACT_ORDER, fact_table
from landfall.storage import files
from landfall.storage.ledger import CompletionMarkers
from landfall.storage.scratch import (
    observe_metrics,
    create_scratch_folder,
    temporary_tables,
)
from landfall.storage.tables import CsvTable, ParquetTable

log = logging.getLogger(__name__)

# Maps each check to its input tables.
_CHECKED_TABLES = {
    checks.null_patterns: ("fact",),
    checks.integrity: ("arrivals", "fact"),
    checks.zero_totals: ("fact",),
    checks.reconciliation: ("arrivals", "demographics", "airports", "fact"),
}
STANDARD_CHECKS = (checks.null_patterns, checks.integrity, checks.zero_totals)

# A partitioned write sorts all of a task's rows unless the task can keep a writer open for each month partition.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class Warehouse:
    """A star schema stored in ``folder``, or by default in scratch space that lasts as long as the application.

    Builds are idempotent. Arrivals are partitioned by source file rather than arrival month, because the file is the
    unit of loading, reloading and correction; a build overwrites only the partitions of its input files.
    The other tables are overwritten in full.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark, "warehouse")
        self.airports = CsvTable(
            spark, f"{self.folder}/airports", AIRPORTS_DIMENSION_SCHEMA
        )
        self.demographics = CsvTable(
            spark, f"{self.folder}/demographics", DEMOGRAPHICS_DIMENSION_SCHEMA
        )
        self.arrivals = ParquetTable(
            spark, f"{self.folder}/arrivals", ARRIVALS_DIMENSION_SCHEMA, "file_month"
        )
        self.fact = ParquetTable(spark, f"{self.folder}/fact", FACT_SCHEMA)
        self.dimensions = {
            "airports": self.airports,
            "demographics": self.demographics,
            "arrivals": self.arrivals,
        }
        self.tables = self.dimensions | {"fact": self.fact}
        self._loaded = CompletionMarkers(spark, f"{self.arrivals.path}/_loaded")

    def has(self, name: str) -> bool:
        """Return whether a table exists.

        An interrupted first write leaves only hidden files. So does an empty arrivals table, which therefore only
        needs its directory to exist.
        """
        path = self.tables[name].path
        return (
            files.exists(self.spark, path)
            if name == "arrivals"
            else bool(files.list_names(self.spark, path))
        )

    def require(self, *names: str) -> None:
        """Raise ``FileNotFoundError`` listing any of the given tables that are missing."""
        if missing := [name for name in names if not self.has(name)]:
            raise FileNotFoundError(
                f"{self.folder} lacks the table {' and the table '.join(missing)}"
            )

    def read(self, *names: str) -> list[DataFrame]:
        self.require(*names)
        return [self.tables[name].read() for name in names]

    def create_views(self, *names: str) -> list[DataFrame]:
        """Register tables as temporary views under their own names. Defaults to all existing tables."""
        names = names or tuple(filter(self.has, self.tables))
        tables = self.read(*names)
        for name, df in zip(names, tables):
            df.createOrReplaceTempView(name)
        return tables

    def loaded_files(self) -> list[int]:
        """Return the file months whose arrivals have been fully loaded."""
        return [int(marker.removeprefix("file-")) for marker in self._loaded]

    def mark_loaded(self, file_month: int) -> None:
        self._loaded.add(f"file-{file_month:02d}")

    def store_arrivals(
        self,
        dataset: Dataset,
        strict: bool = False,
        trim_labels: bool = False,
        append: bool = False,
        skipped_files: Iterable[int] = (),
    ) -> int:
        """Overwrite (or append to) the partitions for the dataset's files, and return the table's new row count."""
        skipped_months = set(skipped_files)
        existing_months = set(self.arrivals.partitions())
        arrivals = dataset.arrivals_dimension(strict, trim_labels).where(
            f"NOT {is_one_of('file_month', skipped_months)}"
        )
        observed_arrivals, metrics = observe_metrics(
            with_settings(arrivals, _CONCURRENT_WRITER_SETTINGS),
            row_count="count(*)",
            months="collect_set(file_month)",
        )
        write = self.arrivals.append if append else self.arrivals.overwrite_partitions
        write(observed_arrivals)

        written_months = set(metrics.get["months"])
        if not append and (
            unwritten_months := existing_months - written_months - skipped_months
        ):
            for month_without_usable_rows in unwritten_months.intersection(
                dataset.source.file_months()
            ):
                self.arrivals.write_partition(
                    month_without_usable_rows, arrivals.limit(0)
                )
        for month in written_months:
            self.mark_loaded(month)
        return (
            self.arrivals.read().count()
            if existing_months
            else metrics.get["row_count"]
        )

    def store_airports(self, dataset: Dataset, strict: bool = False) -> int:
        return _replace(self.airports, dataset.airports_dimension(strict))

    def store_demographics(self, dataset: Dataset) -> int:
        return _replace(
            self.demographics,
            dataset.demographics_dimension().sortWithinPartitions(
                "state", "state_code"
            ),
        )

    def dimension_builds(
        self, dataset: Dataset, strict: bool = False
    ) -> dict[str, Callable[[], int]]:
        """Return a callable per dimension that writes it and returns its row count. The callables are independent."""
        return {
            "airports": partial(self.store_airports, dataset, strict),
            "demographics": partial(self.store_demographics, dataset),
            "arrivals": partial(self.store_arrivals, dataset, strict),
        }

    def build_dimensions(self, dataset: Dataset, strict: bool = False) -> None:
        """Write the three dimensions. With ``strict``, fail on an unknown origin or malformed numeric airport field."""
        run_concurrently(self.spark, *self.dimension_builds(dataset, strict).values())

    def build_fact(self, before_month: int | None = None) -> int:
        """Write the fact table from the stored dimensions, optionally only for months before ``before_month``."""
        arrivals, demographics, airports = self.create_views(
            "arrivals", "demographics", "airports"
        )
        if before_month is not None:
            arrivals = arrivals.where(f"month < {before_month:d}")
        with temporary_tables():
            return self.store_fact(
                fact_table(
                    count_arrivals(arrivals, *COUNT_KEYS), demographics, airports
                )
            )

    def store_fact(self, fact: DataFrame) -> int:
        """Overwrite the fact table, sorted by ``FACT_ORDER``, then log and return the row count."""
        row_count = _replace(self.fact, fact.orderBy(*FACT_ORDER))
        log.info("Wrote %d fact rows to %s", row_count, self.fact.path)
        return row_count

    def check(
        self, *selected_checks: Callable[..., checks.CheckResult]
    ) -> list[checks.CheckResult]:
        """Run the given checks (default: ``STANDARD_CHECKS``) against the stored tables without modifying them.

        Each check saves all evaluated rows, including every failing group, under its name in the ``checks`` directory.
        """
        jobs = [
            partial(
                check,
                *self.read(*_CHECKED_TABLES[check]),
                report_dir=f"{self.folder}/checks",
            )
            for check in selected_checks or STANDARD_CHECKS
        ]
        return run_concurrently(self.spark, *jobs)

    def rows_per_state(self) -> DataFrame:
        """Count rows per state in each stored dimension, returning ``dimension, state_code, row_count``."""
        labelled = (
            table.read().selectExpr(f"'{name}' AS dimension", "state_code")
            for name, table in self.dimensions.items()
        )
        return summarise(
            reduce(DataFrame.union, labelled),
            ["dimension", "state_code"],
            row_count="count(*)",
        )


def _replace(table: CsvTable | ParquetTable, df: DataFrame) -> int:
    df, metrics = observe_metrics(df, row_count="count(*)")
    table.overwrite(df)
    return metrics.get["row_count"]
