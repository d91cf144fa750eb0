"""Stateful streaming jobs that track admission numbers.

State grows with data volume, so it is kept on disk in Spark's RocksDB state store. A micro-batch looks up only its
own keys, regardless of history size. Every key combines the admission number with a date or a fixed span of days,
which spreads a frequent traveller across tasks to avoid skew. State never expires, as records can be arbitrarily late.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from landfall.operators.grouping import summarise, with_columns
from landfall.operators.intervals import with_period_start
from landfall.operators.joins import broadcast_if_small
from landfall.sources.schemas import make_schema
from landfall.star.arrivals import typed_arrivals
from landfall.star.entries import ENTRY_KEY, IS_ENTRY
from landfall.storage.tables import ParquetTable
from landfall.streaming.job import StreamJob

FIRST_RECORDS_SCHEMA = make_schema(
    admnum="bigint",
    arrival_date="date",
    file_month="int",
    id="bigint",
    port_code="string",
    state_code="string",
    batch="bigint",
)
VISITS_SCHEMA = make_schema(admnum="bigint", arrival_date="date", port_code="string")
REENTRIES_SCHEMA = make_schema(
    admnum="bigint",
    arrival_date="date",
    departure_date="date",
    return_date="date",
    days_abroad="int",
    batch="bigint",
)

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state store preallocates megabytes of disk on each start, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_RECORD_STRUCT = "struct(file_month, id, port_code, state_code)"

# In a streaming query this is the micro-batch's planning time, so it distinguishes its records from earlier ones.
_BATCH_TIMESTAMP = "current_timestamp()"


def _get_entry_records(raw_arrivals: DataFrame) -> DataFrame:
    return typed_arrivals(raw_arrivals).where(IS_ENTRY)


class DeduplicateEntries(StreamJob):
    """Deduplicate border entries, keeping the earliest filed record no matter how late a duplicate arrives.

    An entry is appended to ``entries`` by the first micro-batch that contains it. If a monthly file is split across
    batches or lands out of order, an earlier record can arrive later. It is written to ``corrections``, which override
    the entries on read, so the result does not depend on batch boundaries.
    """

    name = "stream_deduplicate_entries"
    settings = _ROCKSDB_STATE_SETTINGS

    @property
    def entries(self) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.folder}/records/kind=entry",
            FIRST_RECORDS_SCHEMA,
            "batch",
        )

    @property
    def corrections(self) -> ParquetTable:
        return ParquetTable(
            self.spark,
            f"{self.folder}/records/kind=correction",
            FIRST_RECORDS_SCHEMA,
            "batch",
        )

    def writers(self, raw_arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        # In a streaming query now() is the micro-batch timestamp, which stays the same when the batch is replayed.
        records = _get_entry_records(raw_arrivals).selectExpr(
            *ENTRY_KEY, f"{_RECORD_STRUCT} AS record", "now() AS seen"
        )
        state = summarise(
            records,
            ENTRY_KEY,
            best="min(struct(record, seen))",
            first="min(seen)",
            last="max(seen)",
        )
        kind_expr = "if(first = last, 'entry', 'correction') AS kind"
        changes = state.where("best.seen = last").selectExpr(
            *ENTRY_KEY, "best.record.*", kind_expr
        )
        return {
            "entries": changes.writeStream.outputMode("update").foreachBatch(
                self.add_batch
            )
        }

    def add_batch(self, changes: DataFrame, batch_id: int) -> None:
        writer = changes.withColumn("batch", F.lit(batch_id)).write.partitionBy(
            "kind", "batch"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{self.folder}/records", mode="overwrite"
        )

    def result(self) -> DataFrame:
        corrections = summarise(
            self.corrections.read_or_empty(),
            ENTRY_KEY,
            correction=f"min({_RECORD_STRUCT})",
        )
        joined = self.entries.read_or_empty().join(
            broadcast_if_small(corrections), list(ENTRY_KEY), "left"
        )
        return joined.selectExpr(
            *ENTRY_KEY, f"inline(array(coalesce(correction, {_RECORD_STRUCT})))"
        )


class AdmissionSessions(StreamJob):
    """Sessionize each admission number's entries to identify commuters.

    The stream appends each distinct visit (admission number, date and port) to ``visits`` once. Sessions are built on
    read, so stored rows never need updating, even when a late record merges two sessions. Dates are bucketed into
    spans short enough that all visits in a span belong to the same session. Only an admission number's pre-aggregated
    spans, about 25 per year, have to be shuffled to a single task to be merged into sessions.
    """

    name = "stream_admission_sessions"
    settings = _ROCKSDB_STATE_SETTINGS
    max_gap_days = 14

    @property
    def visits(self) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/visits", VISITS_SCHEMA)

    def writers(self, raw_arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        visits = _get_entry_records(raw_arrivals).select(VISITS_SCHEMA.names).distinct()
        return {
            "visits": visits.writeStream.format("parquet").option(
                "path", self.visits.path
            )
        }

    def result(self) -> DataFrame:
        day_offset = f"pmod(unix_date(arrival_date), {self.max_gap_days + 1})"
        spans = summarise(
            self.visits.read_or_empty(),
            ["admnum", f"date_sub(arrival_date, {day_offset}) AS span"],
            first_date="min(arrival_date)",
            last_date="max(arrival_date)",
            entries=f"bit_count(bit_or(shiftleft(1L, {day_offset})))",
            ports="collect_set(port_code)",
        )
        return summarise(
            with_period_start(
                spans, "admnum", "first_date", "last_date", self.max_gap_days
            ),
            ["admnum", "period_start AS first_date"],
            last_date="max(last_date)",
            entries="sum(entries)",
            ports="bigint(size(array_distinct(flatten(collect_list(ports)))))",
        )


class QuickReentries(StreamJob):
    """Emit each re-entry under the same admission number within a week of a departure, exactly once.

    Dates are bucketed into spans. The state for an admission number and span holds the records that arrive in that
    span or could be followed by a re-entry in it. Each record therefore serves as both a stay and an entry, usually
    under a single key. A match is appended by the micro-batch that completes the pair, whichever side arrives last.
    """

    name = "stream_quick_reentries"
    settings = _ROCKSDB_STATE_SETTINGS
    max_days_abroad = 7

    # Long enough that few stays cross a span boundary. Must exceed ``max_days_abroad``.
    span_days = 128

    @property
    def table(self) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.folder}/returns", REENTRIES_SCHEMA, "batch"
        )

    def writers(self, raw_arrivals: DataFrame) -> dict[str, DataStreamWriter]:
        records = _get_entry_records(raw_arrivals).selectExpr(
            *ENTRY_KEY,
            "if(departure_date >= arrival_date, departure_date, NULL) AS departure_date",
        )
        date_exprs = (
            "arrival_date",
            "departure_date",
            f"date_add(departure_date, {self.max_days_abroad})",
        )
        spans = ", ".join(
            self._span(f"coalesce({date_expr}, arrival_date)")
            for date_expr in date_exprs
        )
        state = summarise(
            records.selectExpr(
                "*",
                f"explode(array_distinct(array({spans}))) AS span",
                f"{_BATCH_TIMESTAMP} AS seen",
            ),
            ["admnum", "span"],
            records="collect_set(struct(arrival_date, departure_date, seen))",
        )
        pairs = self._pairs(state.where("size(records) > 1"))
        return {
            "returns": pairs.writeStream.outputMode("update").foreachBatch(
                self.add_batch
            )
        }

    def add_batch(self, pairs: DataFrame, batch_id: int) -> None:
        matches = summarise(
            pairs, pairs.drop("reported").columns, reported="bool_or(reported)"
        )
        self.table.overwrite_partitions(
            matches.where("NOT reported").withColumn("batch", F.lit(batch_id))
        )

    def result(self) -> DataFrame:
        return self.table.read_or_empty().drop("batch")

    def _pairs(self, state: DataFrame) -> DataFrame:
        """Pair each stay with its re-entries in a span, flagged ``reported`` if both came from earlier batches."""
        stays = state.selectExpr(
            "admnum",
            "span",
            "records",
            "array_distinct(records.arrival_date) AS entries",
            f"array_distinct(filter(records, record -> record.seen != {_BATCH_TIMESTAMP}).arrival_date) AS earlier_entries",
        ).selectExpr("admnum", "span", "entries", "earlier_entries", "inline(records)")
        pairs = with_columns(
            stays.selectExpr("*", "explode(entries) AS return_date"),
            days_abroad="datediff(return_date, departure_date)",
            reported=f"seen != {_BATCH_TIMESTAMP} AND array_contains(earlier_entries, return_date)",
        )
        return pairs.where(
            f"return_date > arrival_date AND days_abroad BETWEEN 0 AND {self.max_days_abroad} "
            f"AND {self._span('return_date')} = span"
        ).select(*ENTRY_KEY, "departure_date", "return_date", "days_abroad", "reported")

    def _span(self, date_expr: str) -> str:
        return f"floor(unix_date({date_expr}) / {self.span_days})"
