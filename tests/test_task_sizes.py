"""Jobs that group by high-cardinality keys scale their task count with input size, regardless of spark.sql.shuffle.partitions."""

import pytest

from landfall.plans.loading import scan_monthly_files
from landfall.plans.refresh import upsert_refiled_arrivals
from landfall.reports.admissions import merged_stay_periods
from tests.comparing import sorted_tuples
from tests.made_up import make_arrival
from tests.task_metrics import measure_peak_task_metrics

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def narrow_session_and_small_tasks(settings, monkeypatch):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(
        "landfall.operators.partitioning._MOST_ROWS_HELD_PER_TASK", ROWS_PER_TASK
    )


def test_distinct_id_count_limits_rows_per_task(spark, tmp_path, tables_of):
    rows = [make_arrival(cicid=1000.0 * i) for i in range(1500)]
    tables = tables_of(arrivals=[*rows, *rows[:500], make_arrival(cicid=float("nan"))])

    def scan_files():
        assert sorted_tuples(
            scan_monthly_files(spark, tables).select("row_count", "distinct_ids")
        ) == [(2001, 1500)]

    assert (
        measure_peak_task_metrics(spark, tmp_path, scan_files).shuffled_rows
        < 1.5 * ROWS_PER_TASK
    )


def test_upsert_read_and_compaction_limit_rows_per_task(spark, tmp_path, tables_of):
    rows_per_month = {1: 1500, 2: 1000, 3: 100}
    rows = [
        make_arrival(admnum=i + 1, file_month=month)
        for month, row_count in rows_per_month.items()
        for i in range(row_count)
    ]
    tables = tables_of(arrivals=rows + rows[:100])

    def upsert_then_compact():
        for compact in (False, True):
            entries_df = upsert_refiled_arrivals(
                spark, tables, str(tmp_path / "output"), compact
            )
            assert (
                sorted_tuples(entries_df.select("file_month", "versions"))
                == [(1, 1)] * 500 + [(2, 2)] * 900 + [(3, 3)] * 100
            )

    assert (
        measure_peak_task_metrics(spark, tmp_path, upsert_then_compact).shuffled_rows
        < 1.5 * ROWS_PER_TASK
    )


def test_stay_merge_limits_rows_per_task_with_skewed_key(
    spark, tmp_path, tables_of, monkeypatch
):
    monkeypatch.setattr("landfall.operators.skew.ROWS_PER_SALT", 100)
    rows = [
        make_arrival(admnum=admnum, arrdate=20500.0, depdate=20503.0)
        for admnum in range(2, 1502)
    ]
    rows += [
        make_arrival(admnum=1, arrdate=20500.0, depdate=20500.0 + i % 50)
        for i in range(2000)
    ]
    tables = tables_of(arrivals=rows)

    def merge_stays():
        assert sorted_tuples(
            merged_stay_periods(spark, tables).select("nights", "stays")
        ) == [(3, 1)] * 1500 + [(49, 50)]

    assert (
        measure_peak_task_metrics(spark, tmp_path, merge_stays).shuffled_rows
        < 1.5 * ROWS_PER_TASK
    )
