"""Streaming aggregations that maintain running counts by code and date."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from landfall.functions.codes import AIR_MODE_CODE
from landfall.operators.grouping import summarise, upsert, with_columns
from landfall.operators.joins import broadcast_if_small
from landfall.sources.schemas import RAW_ARRIVALS_SCHEMA, make_schema
from landfall.star.airports import count_large_airports_per_state
from landfall.star.arrivals import typed_arrivals, usable_arrivals
from landfall.storage.merged_table import MergedTable
from landfall.storage.scratch import materialize
from landfall.storage.tables import ParquetTable
from landfall.streaming.job import StreamJob

FACT_COUNTS_SCHEMA = make_schema(
    year="int",
    month="int",
    origin_country="string",
    state_code="string",
    number_immigrants="bigint",
    large_airports="bigint",
    median_age="double",
    percentage_foreign_born="double",
)

PORT_QUALITY_SCHEMA = make_schema(
    week_start="date",
    port_code="string",
    row_count="bigint",
    missing_state="bigint",
    dropped="bigint",
    alert="boolean",
)

PORT_WINDOWS_SCHEMA = make_schema(
    port_code="string", window_start="date", arrivals="bigint", by_air="bigint"
)


def _upsert_into(
    table: MergedTable, counts: DataFrame, keys: list[str]
) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's updated counts into the table. Replays are idempotent."""

    def upsert_batch(updates: DataFrame, _batch_id: int) -> None:
        table.merge(lambda existing: upsert(existing, updates, keys))

    return counts.writeStream.outputMode("update").foreachBatch(upsert_batch)


class FactCounts(StreamJob):
    """Maintain the fact table's counts by month, origin and state, without the per-airport fan-out."""

    name = "stream_fact_counts"

    # State size is bounded by the code lists. With a large cluster's shuffle partition count, every micro-batch would
    # commit thousands of nearly empty state stores.
    settings = {"spark.sql.shuffle.partitions": "8"}

    @property
    def table(self) -> MergedTable:
        return MergedTable(self.spark, f"{self.folder}/counts", FACT_COUNTS_SCHEMA)

    @cached_property
    def _states(self) -> DataFrame:
        """The US states covered by the fact table, materialized to avoid recomputing them in every micro-batch."""
        demographics = summarise(
            self.dataset.demographics_dimension(),
            ["state_code"],
            median_age="max(median_age)",
            percentage_foreign_born="max(percentage_foreign_born)",
        )
        airport_counts = count_large_airports_per_state(
            self.dataset.airports_dimension()
        )
        return broadcast_if_small(
            materialize(demographics.join(airport_counts, "state_code"))
        )

    def writers(self, raw_arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        lookups = self.dataset.lookups
        keys = ["year", "month", "origin_country", "state_code"]
        arrivals = lookups.with_country(usable_arrivals(raw_arrivals, lookups))
        counts = summarise(arrivals, keys, number_immigrants="count(*)").join(
            self._states, "state_code"
        )
        return {"counts": _upsert_into(self.table, counts, keys)}

    def result(self) -> DataFrame:
        return self.table.read()


class QualityMonitor(StreamJob):
    """Count all rows by filing week and port, and flag an alert where cleaning would drop too high a percentage."""

    name = "stream_quality_monitor"
    alert_from_rows = 20
    alert_above_percent = 15

    @property
    def table(self) -> MergedTable:
        return MergedTable(self.spark, f"{self.folder}/quality", PORT_QUALITY_SCHEMA)

    def writers(self, raw_arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        flagged = self.dataset.lookups.mark_listed(
            typed_arrivals(raw_arrivals), "state_code", "port_code"
        )
        counts = summarise(
            flagged,
            ["trunc(filed_date, 'week') AS week_start", "port_code"],
            row_count="count(*)",
            missing_state="count_if(state_code IS NULL)",
            dropped="count_if(origin_code IS NULL OR NOT state_code_listed OR NOT port_code_listed)",
        )
        alert = f"row_count >= {self.alert_from_rows} AND 100 * dropped > {self.alert_above_percent} * row_count"
        return {
            "quality": _upsert_into(
                self.table,
                with_columns(counts, alert=alert),
                ["week_start", "port_code"],
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()


class PortWeeklyWindows(StreamJob):
    """Count each port's arrivals in sliding seven-day windows, routing records filed too late to a separate table.

    Each micro-batch is pre-aggregated by day before it is added to the stored windows, so only the daily counts,
    not individual arrivals, are exploded into seven windows.
    """

    name = "stream_port_weekly_windows"
    window_days = 7
    max_filing_delay_days = 30

    @property
    def table(self) -> MergedTable:
        return MergedTable(self.spark, f"{self.folder}/windows", PORT_WINDOWS_SCHEMA)

    @property
    def too_late(self) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/too_late", RAW_ARRIVALS_SCHEMA)

    def writers(self, raw_arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        arrivals = usable_arrivals(raw_arrivals, self.dataset.lookups).where(
            "arrival_date IS NOT NULL"
        )
        is_late = f"(datediff(filed_date, arrival_date) > {self.max_filing_delay_days})"
        on_time = arrivals.where(f"{is_late} IS NOT TRUE").selectExpr(
            "port_code", "arrival_date", "mode_code"
        )
        late = arrivals.where(is_late).selectExpr(*RAW_ARRIVALS_SCHEMA.names)
        return {
            "windows": on_time.writeStream.foreachBatch(self.add_batch),
            "too_late": late.writeStream.format("parquet").option(
                "path", self.too_late.path
            ),
        }

    def add_batch(self, arrivals: DataFrame, batch_id: int) -> None:
        daily_counts = summarise(
            arrivals,
            ["port_code", "arrival_date"],
            arrivals="count(*)",
            by_air=f"count_if(mode_code = {AIR_MODE_CODE})",
        )
        starts = ", ".join(
            f"date_sub(arrival_date, {offset})" for offset in range(self.window_days)
        )
        deltas = daily_counts.selectExpr(
            "port_code",
            f"explode(array({starts})) AS window_start",
            "arrivals",
            "by_air",
        )

        def apply_deltas(existing: DataFrame) -> DataFrame:
            combined = existing.unionByName(deltas)
            return summarise(
                combined,
                ["port_code", "window_start"],
                arrivals="sum(arrivals)",
                by_air="sum(by_air)",
            )

        self.table.merge(apply_deltas, batch=str(batch_id))

    def result(self) -> DataFrame:
        return self.table.read()
