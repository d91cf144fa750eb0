"""Incrementally updated arrival counts per day and state, with tracking of processed records."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.codes import VISA_CATEGORIES, is_one_of
from landfall.functions.parsing import date_literal
from landfall.operators.grouping import summarise
from landfall.operators.joins import broadcast_if_small
from landfall.session import run_concurrently
from landfall.sources.schemas import make_schema
from landfall.star.dataset import Dataset
from landfall.storage.merged_table import MergedTable
from landfall.storage.scratch import (
    materialize,
    materialize_and_measure,
    temporary_tables,
)
from landfall.storage.tables import ParquetTable

_VISA_COUNTS = {
    category.lower(): f"count_if(visa_code = {code})"
    for code, category in VISA_CATEGORIES.items()
}

DASHBOARD_SCHEMA = make_schema(
    arrival_date="date",
    state_code="string",
    arrivals="bigint",
    **dict.fromkeys(_VISA_COUNTS, "bigint"),
    last_filed="date",
    last_run="int",
)

# ``bits`` is a bitmap of the 64 record ids starting at ``first_id``. A set bit means the run processed that record.
_PROCESSED_IDS_SCHEMA = make_schema(
    file_month="int", first_id="double", bits="bigint", run="int"
)
_ID_BLOCK_KEYS = ["file_month", "first_id"]
_BIT_POSITION_EXPR = "if(cicid BETWEEN 0 AND 1e15, int(cicid % 64), 0)"


class Dashboard:
    """Maintains arrival counts by tracking processed record ids instead of a date watermark.

    Late-arriving records are counted regardless of filing date, and reprocessing a file counts only its new records.
    A record is identified by its file and id and is processed exactly once, together with any duplicates present
    at that time.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.table = MergedTable(spark, f"{base_dir}/counts", DASHBOARD_SCHEMA)
        self._taken = ParquetTable(
            spark, f"{base_dir}/taken", _PROCESSED_IDS_SCHEMA, "run"
        )

    @temporary_tables()
    def merge(self, dataset: Dataset, run_dates: Sequence[date]) -> None:
        """For each of the ascending ``run_dates``, merge new records that were filed by then or have no filing date.

        A date with no new records is recorded as a run only if it follows all previous dates and is not ``date.max``.
        """
        previous_dates = [
            date.fromisoformat(batch.partition(":")[2])
            for batch in self.table.merged_batches()
        ]
        run_id = len(previous_dates)
        latest_date = max(set(previous_dates) - {date.max}, default=date.min)

        cases = " ".join(
            f"WHEN filed_date <= {date_literal(run_date)} THEN {index}"
            for index, run_date in enumerate(run_dates)
        )
        new_arrivals = self._not_taken(dataset, run_id).selectExpr(
            "*", f"CASE WHEN filed_date IS NULL THEN 0 {cases} END AS due"
        )
        aggregations = {
            "arrivals": "count(*)",
            **_VISA_COUNTS,
            "last_filed": "max(filed_date)",
        }
        changes = summarise(
            new_arrivals, ["due", "arrival_date", "state_code"], **aggregations
        )
        bitmaps = summarise(
            new_arrivals, ["due", *_ID_BLOCK_KEYS], bits="bit_or(shiftleft(1L, bit))"
        )
        (changes, metrics), bitmaps = run_concurrently(
            self.spark,
            partial(materialize_and_measure, changes, due="collect_set(due)"),
            partial(materialize, bitmaps),
        )
        for index, run_date in enumerate(run_dates):
            if index in metrics["due"] or latest_date < run_date < date.max:
                run_id += 1
                # A run's bitmaps take effect only once its counts are committed.
                self._taken.write_partition(run_id, bitmaps.where(f"due = {index}"))
                run_changes = changes.where(f"due = {index}").selectExpr(
                    "* EXCEPT (due)", f"{run_id} AS last_run"
                )
                self.table.merge(
                    partial(_merge_counts, run_changes), batch=f"{run_id}:{run_date}"
                )

    def _not_taken(self, dataset: Dataset, last_run_id: int) -> DataFrame:
        """Return unprocessed usable arrivals with an arrival date. Reads only the bitmaps for the dataset's files."""
        file_filter = is_one_of(
            "file_month", dataset.source.file_months() if last_run_id else ()
        )
        bitmaps = self._taken.read_or_empty().where(
            f"run <= {last_run_id} AND {file_filter}"
        )
        processed = summarise(bitmaps, _ID_BLOCK_KEYS, taken="bit_or(bits)")
        arrivals = dataset.usable_arrivals().where("arrival_date IS NOT NULL")
        indexed = arrivals.selectExpr(
            "*",
            f"{_BIT_POSITION_EXPR} AS bit",
            f"cicid - {_BIT_POSITION_EXPR} AS first_id",
        )
        return indexed.join(
            broadcast_if_small(processed), _ID_BLOCK_KEYS, "left"
        ).where("bit_get(coalesce(taken, 0), bit) = 0")


def _merge_counts(changes: DataFrame, stored: DataFrame) -> DataFrame:
    return summarise(
        stored.unionByName(changes),
        ["arrival_date", "state_code"],
        **{name: f"sum({name})" for name in ("arrivals", *_VISA_COUNTS)},
        last_filed="max(last_filed)",
        last_run="max(last_run)",
    )
