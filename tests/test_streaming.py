"""Each job is restarted for every batch and replays that batch, simulating a failure just before the checkpoint commit."""

from datetime import date, timedelta
from pathlib import Path
from random import Random

import pytest

from landfall.streaming.admissions import (
    AdmissionSessions,
    DeduplicateEntries,
    QuickReentries,
)
from landfall.streaming.counts import FactCounts, PortWeeklyWindows, QualityMonitor
from landfall.streaming.dimension import ArrivalsDimension
from landfall.streaming.job import StreamJob, read_landing_folder
from tests.comparing import sorted_tuples
from tests.made_up import make_airport, make_arrival, city, day, write_monthly_files


def delete_last_commit(job: StreamJob) -> None:
    for commits_dir in Path(job.folder).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def input_rows_per_stage(spark) -> dict[int, int]:
    """Return the input row count of each recent stage, as recorded by Spark's listener."""
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    stages = context.statusStore().stageList(
        None, False, False, gateway.new_array(gateway.jvm.double, 0), None
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(min(stages.size(), 300)))
    }


@pytest.fixture
def feed(spark, tmp_path, tables_of):
    static_tables = tables_of(
        cities=[city(), city(state_code="BB")],
        airports=[make_airport(), make_airport()],
    )

    def run_batches(job_class: type[StreamJob], *batches: list[dict]) -> StreamJob:
        job = job_class(spark, static_tables, str(tmp_path / "output"))
        for rows in batches:
            write_monthly_files(tmp_path / "landing", rows)
            job.catch_up(read_landing_folder(spark, str(tmp_path / "landing")))
            delete_last_commit(job)
            job.catch_up(read_landing_folder(spark, str(tmp_path / "landing")))
        return job

    return run_batches


def march(day_of_month: int) -> date:
    return date(2016, 3, day_of_month)


def make_entry(arrival_day: int, departure_day: int | None = None, **overrides) -> dict:
    depdate = departure_day and day(march(departure_day).isoformat())
    return make_arrival(
        **{
            "admnum": 5,
            "arrdate": day(march(arrival_day).isoformat()),
            "depdate": depdate,
        }
        | overrides
    )


def test_dimension_rows_are_appended_exactly_once(feed):
    job = feed(
        ArrivalsDimension,
        [make_arrival(cicid=1.0)] * 2,
        [make_arrival(cicid=2.0, file_month=2), make_arrival(i94addr=None)],
    )
    assert [row[0] for row in sorted_tuples(job.result())] == [1, 1, 2]


def test_single_run_processes_multiple_batches(spark, tmp_path, empty_tables):
    write_monthly_files(
        tmp_path / "landing", [make_arrival(file_month=month) for month in (1, 2, 3)]
    )
    job = ArrivalsDimension(spark, empty_tables, str(tmp_path / "output"))
    assert job.result().count() == 0
    job.catch_up(
        read_landing_folder(spark, str(tmp_path / "landing"), max_files_per_batch=1)
    )
    assert (
        job.result().count()
        == len(list(Path(job.folder).glob("checkpoints/*/commits/[0-9]*")))
        == 3
    )


def test_late_rows_increment_stored_fact_counts(feed):
    first_batch = [
        make_arrival(),
        make_arrival(i94yr=None),
        make_arrival(i94mon=2.0),
        make_arrival(i94addr="BB"),
    ]
    job = feed(
        FactCounts,
        first_batch,
        [make_arrival(file_month=9), make_arrival(file_month=9, i94yr=None)],
    )
    assert sorted_tuples(job.result()) == [
        (2016, 1, "NORLAND", "AA", 2, 2, 40.0, 10.0),
        (2016, 2, "NORLAND", "AA", 1, 2, 40.0, 10.0),
        (None, 1, "NORLAND", "AA", 2, 2, 40.0, 10.0),
    ]


def test_bounded_state_ignores_session_shuffle_partitions(spark, settings, feed):
    settings({"spark.sql.shuffle.partitions": "500"})
    job = feed(FactCounts, [make_arrival()])
    assert len(list(Path(job.folder).glob("checkpoints/*/state/0/[0-9]*"))) == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_quality_alert_clears_after_valid_rows_arrive(feed):
    monday = date(2016, 1, 4)
    job = feed(QualityMonitor, [make_arrival()] * 14 + [make_arrival(i94addr=None)] * 6)
    assert sorted_tuples(job.result()) == [(monday, "P01", 20, 6, 6, True)]
    job = feed(
        QualityMonitor,
        [make_arrival()] * 20 + [make_arrival(i94port=None, dtadfile="")],
    )
    assert sorted_tuples(job.result()) == [
        (None, None, 1, 0, 1, False),
        (monday, "P01", 40, 6, 6, False),
    ]


def test_window_counts_exclude_only_rows_filed_too_late(feed):
    second_batch = [
        make_entry(11, i94mode=3.0, dtadfile="20160410"),
        make_entry(11, cicid=7.0, dtadfile="20160411"),
    ]
    job = feed(PortWeeklyWindows, [make_entry(10, dtadfile=None)], second_batch)
    windows = {
        row.window_start.day: (row.arrivals, row.by_air)
        for row in job.result().collect()
    }
    assert windows == {4: (1, 1), **dict.fromkeys(range(5, 11), (2, 1)), 11: (1, 0)}
    assert [row.cicid for row in job.too_late.read().collect()] == [7]


def test_deduplication_keeps_first_record_per_entry(feed):
    first_batch = [
        make_entry(1, cicid=4.0),
        *[make_entry(1, cicid=3.0, i94addr="first")] * 2,
        make_entry(1, admnum=0),
    ]
    job = feed(
        DeduplicateEntries,
        first_batch,
        [
            make_entry(1, cicid=1.0, file_month=12),
            make_entry(2, cicid=2.0, file_month=12),
        ],
    )
    assert sorted_tuples(job.result()) == [
        (5, march(1), 1, 3, "P01", "first"),
        (5, march(2), 12, 2, "P01", "AA"),
    ]


def test_deduplication_keeps_first_record_when_month_spans_batches(feed):
    batches = [
        [make_entry(1, cicid=2.0, file_month=3)],
        [make_entry(1, cicid=9.0)],
        [make_entry(1, cicid=1.0)],
        [make_entry(1, cicid=5.0)],
    ]
    job = feed(DeduplicateEntries, *batches)
    assert sorted_tuples(job.result()) == [(5, march(1), 1, 1, "P01", "AA")]
    assert job.entries.read().count() == 1


@pytest.mark.parametrize(
    ("job_class", "result_rows"),
    [(DeduplicateEntries, 100), (AdmissionSessions, 5), (QuickReentries, 5 * 112)],
)
def test_batch_input_rows_do_not_grow_with_history(
    spark, settings, tmp_path, job_class, result_rows
):
    settings({"spark.sql.shuffle.partitions": "1"})
    for day_of_month in range(1, 21):
        write_monthly_files(
            tmp_path / "landing",
            [make_entry(day_of_month, day_of_month, admnum=n) for n in range(1, 6)],
        )
    job = job_class(spark, str(tmp_path), str(tmp_path / "output"))
    previous_stages = input_rows_per_stage(spark)
    job.catch_up(
        read_landing_folder(spark, str(tmp_path / "landing"), max_files_per_batch=1)
    )
    row_counts = [
        count
        for stage_id, count in input_rows_per_stage(spark).items()
        if count and stage_id not in previous_stages
    ]
    assert len(row_counts) >= 20 and max(row_counts) == 5
    assert job.result().count() == result_rows


def test_late_entry_merges_two_sessions(feed):
    other_session = (6, march(9), march(9), 1, 0)
    job = feed(
        AdmissionSessions,
        [make_entry(1), make_entry(16), make_entry(9, admnum=6, i94port=None)],
    )
    assert sorted(sorted_tuples(job.result())) == [
        (5, march(1), march(1), 1, 1),
        (5, march(16), march(16), 1, 1),
        other_session,
    ]
    job = feed(AdmissionSessions, [make_entry(2), make_entry(16, i94port="P02")])
    assert sorted_tuples(job.result()) == [
        (5, march(1), march(16), 3, 2),
        other_session,
    ]


def test_reentry_is_emitted_once_regardless_of_record_order(feed):
    job = feed(
        QuickReentries,
        [make_entry(10, 12)],
        [make_entry(1, 3), make_entry(10, 12), make_entry(12, 12), make_entry(20)],
    )
    assert sorted(sorted_tuples(job.result())) == [
        (5, march(1), march(3), march(10), 7),
        (5, march(10), march(12), march(12), 0),
    ]


def test_reentry_state_is_updated_once_per_record(spark, tmp_path):
    write_monthly_files(
        tmp_path / "landing",
        [make_entry(10, 12, admnum=admnum) for admnum in range(1, 51)],
    )
    job = QuickReentries(spark, str(tmp_path), str(tmp_path / "output"))
    (query,) = job.start(
        read_landing_folder(spark, str(tmp_path / "landing")), availableNow=True
    )
    query.awaitTermination()
    assert (
        sum(
            state.numRowsUpdated
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
        == 50
    )


def test_reentries_are_detected_exactly_once_across_random_dates(feed):
    rng, stays = Random(1), []
    for admnum in range(1, 15):
        for arrival in (
            date(2016, 1, 1) + timedelta(offset)
            for offset in rng.sample(range(400), 100)
        ):
            nights = rng.choice([None, -2, 0, 1, 5, 30, 150, 300])
            stays.append(
                (
                    admnum,
                    arrival,
                    None if nights is None else arrival + timedelta(nights),
                )
            )
    rows = [
        make_arrival(
            admnum=admnum,
            arrdate=day(arrival.isoformat()),
            depdate=departure and day(departure.isoformat()),
        )
        for admnum, arrival, departure in stays + stays[::2]
    ]
    rng.shuffle(rows)
    expected = {
        (admnum, arrival, departure, reentry, (reentry - departure).days)
        for admnum, arrival, departure in stays
        for other_admnum, reentry, _ in stays
        if admnum == other_admnum
        and departure
        and arrival <= departure
        and arrival < reentry
        and 0 <= (reentry - departure).days <= 7
    }
    job = feed(QuickReentries, rows[0::3], rows[1::3], rows[2::3])
    assert sorted(sorted_tuples(job.result())) == sorted(expected)


def test_small_state_store_does_not_preallocate_disk_space(spark, tmp_path):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(
            spark.sparkContext._jsc.sc().conf()
        )
    )
    existing_manifests = set(local_dir.rglob("MANIFEST-*"))
    write_monthly_files(tmp_path / "landing", [make_entry(10, 12)])
    job = QuickReentries(spark, str(tmp_path), str(tmp_path / "output"))
    (query,) = job.start(
        read_landing_folder(spark, str(tmp_path / "landing")), processingTime="1 second"
    )
    try:
        query.processAllAvailable()
        assert (
            max(
                path.stat().st_blocks * 512
                for path in set(local_dir.rglob("MANIFEST-*")) - existing_manifests
            )
            < 1_000_000
        )
    finally:
        query.stop()
