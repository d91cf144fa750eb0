"""Table of border entries, upserted so that a refiled record replaces the earlier version."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.codes import is_one_of
from landfall.operators.grouping import summarise
from landfall.operators.partitioning import repartition_by_size
from landfall.session import run_concurrently
from landfall.sources.schemas import RAW_ARRIVALS_SCHEMA, make_schema
from landfall.star.entries import ENTRY_KEY, IS_ENTRY, latest_records
from landfall.storage.merged_table import MergedTable
from landfall.storage.scratch import materialize, temporary_tables
from landfall.storage.tables import ParquetTable

_ENTRIES_SCHEMA = make_schema(
    admnum="bigint",
    arrival_date="date",
    file_month="int",
    id="bigint",
    port_code="string",
    state_code="string",
    departure_date="date",
    versions="bigint",
    is_amendment="boolean",
)

_VALUE_COLUMNS = ("port_code", "state_code", "departure_date")

# A month is compacted once its amendments would exceed this fraction of its base rows.
MAX_AMENDED_SHARE = 0.1


class CurrentEntries:
    """Merge-on-read table with the latest record for each entry and the number of ``versions`` filed.

    Late-arriving records affect nearly every earlier month, so in-place updates would rewrite the whole year for each
    file. Instead, each arrival month has two partitions, merged at read time: base rows under the month number and
    amendments under its negation. A file with few records for a month is upserted into the amendments without
    reading the base rows. Once the amendments exceed ``MAX_AMENDED_SHARE``, both partitions are compacted into one.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.table = MergedTable(
            spark,
            f"{base_dir}/entries",
            _ENTRIES_SCHEMA,
            "if(is_amendment, -1, 1) * month(arrival_date)",
        )
        self.set_aside = ParquetTable(
            spark, f"{base_dir}/set_aside", RAW_ARRIVALS_SCHEMA, "file_month"
        )

    def read(self) -> DataFrame:
        """Return the current entries, scanning each stored row once and joining only months with amendments."""
        amended_months = self._amended_months()
        unamended_months = [
            month
            for month in self.table.partition_sizes()
            if abs(month) not in amended_months
        ]
        record_expr = f"struct(file_month, id, {', '.join(_VALUE_COLUMNS)})"
        base = self.table.read(amended_months).selectExpr(
            *ENTRY_KEY, f"{record_expr} AS main", "versions"
        )
        amendments = self.table.read([-month for month in amended_months])
        updates = amendments.selectExpr(
            *ENTRY_KEY, f"{record_expr} AS later", "versions AS more"
        )
        row_count = self._rows_in(
            [*amended_months, *(-month for month in amended_months)]
        )
        base, updates = (
            repartition_by_size(df, *ENTRY_KEY, row_count=row_count)
            for df in (base, updates)
        )
        merged = base.join(updates, list(ENTRY_KEY), "full").selectExpr(
            *ENTRY_KEY,
            "greatest(main, later) AS record",
            "coalesce(versions, 0) + coalesce(more, 0) AS versions",
        )
        unamended = self.table.read(unamended_months).drop("is_amendment")
        return unamended.unionByName(
            merged.selectExpr(*ENTRY_KEY, "record.*", "versions")
        )

    @temporary_tables()
    def merge(self, arrivals: DataFrame) -> None:
        """Upsert the typed ``arrivals`` from files that have not been merged yet.

        Files are read together and committed one at a time. Rows missing an admission number or arrival date are
        quarantined in ``set_aside``.
        """
        new_arrivals = arrivals.where(
            f"NOT {is_one_of('file_month', map(int, self.table.merged_batches()))}"
        )
        # Deduplicate all files up front so that each merge needs only one shuffle.
        valid_arrivals = new_arrivals.where(IS_ENTRY).select(
            *ENTRY_KEY, "id", *_VALUE_COLUMNS, "file_month"
        )
        deduplicated = repartition_by_size(
            valid_arrivals, *valid_arrivals.columns, row_count=new_arrivals.count()
        ).distinct()
        records, _ = run_concurrently(
            self.spark,
            lambda: materialize(deduplicated, "file_month"),
            lambda: self.set_aside.overwrite_partitions(
                new_arrivals.where(f"NOT {IS_ENTRY}").hint("rebalance")
            ),
        )
        counts_by_file = defaultdict(dict)
        for file_month, arrival_month, count in summarise(
            records, ["file_month", "month(arrival_date)"], size="count(*)"
        ).collect():
            counts_by_file[file_month][arrival_month] = count
        for file_month in sorted(counts_by_file):
            file_records = records.where(f"file_month = {file_month}")
            self._upsert(
                file_records.selectExpr("*", "1L AS versions"),
                counts_by_file[file_month],
                batch=str(file_month),
            )

    def compact(self) -> None:
        """Compact all amendments into the base partitions so that reads need no join."""
        if months := self._amended_months():
            partitions = [*months, *(-month for month in months)]
            self.table.merge(
                lambda existing: _deduplicate_entries(
                    existing, self._rows_in(partitions), months
                ),
                partitions=partitions,
            )

    def _upsert(
        self, records: DataFrame, counts_by_month: Mapping[int, int], batch: str
    ) -> None:
        partition_sizes = Counter(self.table.partition_sizes())
        months_to_compact = [
            month
            for month, count in counts_by_month.items()
            if partition_sizes[-month] + count
            > MAX_AMENDED_SHARE * partition_sizes[month]
        ]
        partitions = [*months_to_compact, *(-month for month in counts_by_month)]
        row_count = sum(counts_by_month.values()) + self._rows_in(partitions)
        self.table.merge(
            lambda existing: _deduplicate_entries(
                records.unionByName(existing.drop("is_amendment")),
                row_count,
                months_to_compact,
            ),
            batch,
            partitions,
        )

    def _rows_in(self, partitions: Iterable[int]) -> int:
        partition_sizes = self.table.partition_sizes()
        return sum(partition_sizes.get(partition, 0) for partition in partitions)

    def _amended_months(self) -> list[int]:
        return [
            -partition for partition in self.table.partition_sizes() if partition < 0
        ]


def _deduplicate_entries(
    records: DataFrame, row_count: int, months_to_compact: list[int]
) -> DataFrame:
    is_amendment = (
        f"NOT {is_one_of('month(arrival_date)', months_to_compact)} AS is_amendment"
    )
    repartitioned = repartition_by_size(records, *ENTRY_KEY, row_count=row_count)
    return latest_records(
        repartitioned, _VALUE_COLUMNS, versions="sum(versions)"
    ).selectExpr("*", is_amendment)
