"""Tests for interrupted, repeated and out-of-order loads and refreshes, and for quarantined rows."""

from collections import Counter
from datetime import date

import pytest

from landfall.plans.current_entries import CurrentEntries
from landfall.plans.loading import (
    ArrivalsLoader,
    reload_arrivals_month,
    resume_arrivals_load,
    scan_monthly_files,
)
from landfall.plans.refresh import (
    refresh_daily_dashboard,
    refresh_fact_monthly,
    upsert_refiled_arrivals,
)
from landfall.plans.warehouse import Warehouse
from landfall.quality.arrival_audits import (
    quarantine_dropped_arrivals,
    validate_arrival_rules,
)
from landfall.sources import RawFiles
from landfall.sources.schemas import RAW_ARRIVALS_SCHEMA
from tests.comparing import sorted_tuples
from tests.made_up import make_airport, make_arrival, city, day, write_delivery


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def three_files(spark, tmp_path) -> RawFiles:
    """Create three monthly files, each with a duplicated record for its own month; the third also has a late January record."""
    rows = [
        make_arrival(file_month=month, i94mon=float(month)) for month in (1, 2, 3)
    ] * 2 + [make_arrival(file_month=3)]
    return RawFiles(
        spark, *write_delivery(tmp_path / "raw", rows, [city()], [make_airport()])
    )


def test_scan_lists_each_file(spark, three_files):
    expected_date = date(2016, 1, 10)
    counts = [(1, 2, 1, 2, 2), (2, 2, 1, 2, 2), (3, 3, 2, 3, 3)]
    assert sorted_tuples(scan_monthly_files(spark, three_files)) == [
        (*row, expected_date, expected_date) for row in counts
    ]


@pytest.mark.parametrize("stop_at", [1, 2, 3])
def test_load_resumes_after_failure_on_any_file(spark, three_files, output, stop_at):
    class FailingLoader(ArrivalsLoader):
        def mark_finished(self, file_month):
            if file_month == stop_at:
                raise InterruptedError
            super().mark_finished(file_month)

    warehouse = Warehouse(spark, output)
    with pytest.raises(InterruptedError):
        FailingLoader(warehouse, three_files.lookups).load(three_files)
    assert ArrivalsLoader(warehouse, three_files.lookups).load(three_files) == list(
        range(stop_at, 4)
    )
    summary = sorted_tuples(resume_arrivals_load(spark, three_files, output))
    assert summary == [
        (1, 2016, 1, 2, 1),
        (2, 2016, 2, 2, 1),
        (3, 2016, 1, 1, 1),
        (3, 2016, 3, 2, 1),
    ]


def test_reload_replaces_one_file_and_preserves_late_rows_for_its_month(
    spark, three_files, output, tables_of
):
    resume_arrivals_load(spark, three_files, output)
    unchanged_rows = [
        (2016, 1, "AA", 1, 0),
        (2016, 2, "AA", 2, 0),
        (2016, 3, "AA", 2, 0),
    ]
    corrected_tables = tables_of(
        arrivals=[make_arrival(i94addr="BB"), make_arrival(file_month=2)]
    )
    for _ in range(2):
        assert sorted_tuples(
            reload_arrivals_month(spark, corrected_tables, output, 1)
        ) == sorted([*unchanged_rows, (2016, 1, "BB", 1, 1)])
    assert (
        sorted_tuples(
            reload_arrivals_month(
                spark, tables_of(arrivals=[make_arrival(i94addr=None)]), output, 1
            )
        )
        == unchanged_rows
    )


def test_fact_refresh_merges_files_exactly_once_in_any_order(
    spark, three_files, output
):
    def refresh(*months):
        fact_df = refresh_fact_monthly(
            spark, RawFiles(spark, three_files.folder, months), output
        )
        return dict(sorted_tuples(fact_df.select("month", "number_immigrants")))

    assert refresh(3) == {1: 1, 3: 2}
    assert refresh(1) == {1: 3, 3: 2}
    assert refresh(1, 2, 3) == refresh(2) == {1: 3, 2: 2, 3: 2}


def test_fact_refresh_does_not_open_merged_files(spark, three_files, output, tmp_path):
    refresh_fact_monthly(spark, RawFiles(spark, three_files.folder, [1]), output)
    # Deliberately corrupt these files so that reading them again would fail.
    for path in (tmp_path / "raw/arrivals/file_month=1").iterdir():
        path.write_text("no longer Parquet")
    (tmp_path / "raw/airport_codes.csv").write_text("no longer airports")
    assert refresh_fact_monthly(spark, three_files, output).count() == 3


def test_dashboard_refreshes_incrementally(spark, tables_of, output):
    filing_dates = ["20160110", "never", "20160111", "20160113"]
    tables = tables_of(
        arrivals=[make_arrival(dtadfile=date_str) for date_str in filing_dates]
    )

    def refresh(day_of_month: int):
        (row,) = refresh_daily_dashboard(
            spark, tables, output, [date(2016, 1, day_of_month)]
        ).collect()
        return row.arrivals, row.pleasure, row.last_filed.day, row.last_run

    assert refresh(10) == (2, 2, 10, 1)
    assert refresh(11) == refresh(11) == refresh(10) == refresh(12) == (3, 3, 11, 2)
    assert refresh(13) == (4, 4, 13, 4)


def test_dashboard_refresh_without_cutoff_still_accepts_later_filings(
    spark, tables_of, output
):
    rows = [make_arrival(dtadfile="20170105"), make_arrival(dtadfile="20170106")]
    for available_rows, expected in [
        (rows[:1], (1, 1)),
        (rows[:1], (1, 1)),
        (rows, (2, 2)),
    ]:
        dashboard_df = refresh_daily_dashboard(
            spark, tables_of(arrivals=available_rows), output, [date.max]
        )
        assert sorted_tuples(dashboard_df.select("arrivals", "last_run")) == [expected]


@pytest.mark.parametrize(
    "later_file", [1, 2], ids=["rest of the same file", "next file"]
)
@pytest.mark.parametrize(
    "options",
    [{}, {"filed_through": [date(2016, 6, 1)]}],
    ids=["default dates", "one date"],
)
def test_incremental_dashboard_counts_match_single_run(
    spark, tables_of, output, later_file, options
):
    first_batch = [make_arrival(cicid=64.0, dtadfile="20160301")] * 2 + [
        make_arrival(cicid=127.0, dtadfile=None)
    ]
    filing_dates = {64.5: None, 65.0: "never", 126.0: "20160110", -1.0: "20160302"}
    second_batch = [
        make_arrival(cicid=cicid, dtadfile=date_str, file_month=later_file)
        for cicid, date_str in filing_dates.items()
    ]
    for rows, expected in [
        (first_batch, 3),
        (second_batch, 7),
        (first_batch + second_batch, 7),
    ]:
        dashboard_df = refresh_daily_dashboard(
            spark, tables_of(arrivals=rows), output, **options
        )
        assert sorted_tuples(dashboard_df.select("arrivals")) == [(expected,)]


def test_upsert_keeps_latest_record_regardless_of_file_order(spark, tables_of, output):
    january_rows = [make_arrival(admnum=5, cicid=9.0)] * 2 + [make_arrival(admnum=0)]
    february_rows = [
        make_arrival(admnum=5, file_month=2, cicid=1.0),
        make_arrival(admnum=5, file_month=2, cicid=2.0, depdate=None),
    ]
    february_rows += [make_arrival(file_month=2, arrdate=None)]
    for rows in (february_rows, january_rows, january_rows + february_rows):
        entries_df = upsert_refiled_arrivals(spark, tables_of(arrivals=rows), output)
    assert sorted_tuples(entries_df) == [
        (5, date(2016, 1, 10), 2, 2, "P01", "AA", None, 3)
    ]
    rejected_df = CurrentEntries(spark, f"{output}/current_entries").set_aside.read()
    assert sorted_tuples(rejected_df.select("file_month")) == [(1,), (2,)]


def test_small_upsert_is_atomic_and_does_not_rewrite_existing_files(
    spark, tables_of, output, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    entries = CurrentEntries(spark, f"{output}/current_entries")
    original_versions = [(admnum, 1) for admnum in range(1, 31)]
    upsert_refiled_arrivals(
        spark,
        tables_of(
            arrivals=[make_arrival(admnum=admnum) for admnum, _ in original_versions]
        ),
        output,
    )
    january_files = entries.read().inputFiles()
    rows = [make_arrival(admnum=admnum, file_month=2) for admnum in (1, 31)]
    rows += [make_arrival(admnum=32, file_month=2, arrdate=day("2016-02-01"))]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("landfall.storage.files.create_text", fail_commit)
        upsert_refiled_arrivals(spark, tables_of(arrivals=rows), output)
    assert (
        sorted(sorted_tuples(entries.read().select("admnum", "versions")))
        == original_versions
    )

    upserted_df = upsert_refiled_arrivals(spark, tables_of(arrivals=rows), output)
    assert sorted(sorted_tuples(upserted_df.select("admnum", "versions"))) == [
        (1, 2),
        *original_versions[1:],
        (31, 1),
        (32, 1),
    ]
    assert entries.table.read([1]).inputFiles() == january_files
    assert entries.table.partition_sizes() == {1: 30, -1: 2, 2: 1}
    assert (
        upserted_df._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 3
    )

    assert sorted_tuples(
        upsert_refiled_arrivals(spark, tables_of(), output, compact=True)
    ) == sorted_tuples(upserted_df)
    assert entries.table.partition_sizes() == {1: 31, 2: 1}


def test_accumulated_updates_trigger_compaction(spark, tables_of, output):
    rows = [make_arrival(admnum=admnum) for admnum in range(1, 21)]
    rows += [make_arrival(admnum=month, file_month=month) for month in (2, 3, 4)]
    assert (
        upsert_refiled_arrivals(spark, tables_of(arrivals=rows), output)
        .where("versions = 2")
        .count()
        == 3
    )
    assert CurrentEntries(
        spark, f"{output}/current_entries"
    ).table.partition_sizes() == {1: 20}


def test_dropped_rows_are_quarantined_with_all_columns_and_first_reason(
    spark, tables_of, output
):
    rows = [
        make_arrival(i94addr=None, i94res=None),
        make_arrival(i94res=None, i94addr=""),
        make_arrival(i94addr="", i94port=None),
    ]
    rows += [make_arrival(i94port=None)] * 2 + [
        make_arrival(i94res=5.0),
        make_arrival(),
    ]
    quarantine_dropped_arrivals(spark, tables_of(arrivals=rows), output)
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert quarantine_df.columns == [*RAW_ARRIVALS_SCHEMA.names, "reason"]
    reason_counts = Counter(row.reason for row in quarantine_df.collect())
    assert reason_counts == {
        "null_state": 1,
        "null_origin": 1,
        "unknown_state": 1,
        "unknown_port": 2,
    }


def test_invalid_rows_are_stored_with_all_violated_rules(spark, tables_of, output):
    rows = [
        make_arrival(),
        make_arrival(i94mode=None),
        make_arrival(cicid=1.0, depdate=day("2016-01-09"), i94visa=4.0, matflag=None),
    ]
    validate_arrival_rules(spark, tables_of(arrivals=rows), output)
    violations_df = spark.read.parquet(f"{output}/violations").select(
        "cicid", "broken_rules"
    )
    assert sorted_tuples(violations_df) == [
        (1.0, ["departure_order", "visa_code", "match_flag"])
    ]
