"""Tests that jobs on an existing warehouse update the intended data and leave everything else unchanged."""

from pathlib import Path

import pytest

from landfall.plans import dimensions, facts
from landfall.plans.airport_history import build_airport_history
from landfall.plans.loading import reload_arrivals_month
from landfall.plans.monthly_update import update_warehouse_monthly
from landfall.plans.refresh import (
    refresh_fact_after_dimension_change,
    refresh_fact_monthly,
)
from landfall.plans.replay import replay_quarantined_arrivals
from landfall.plans.warehouse import Warehouse
from landfall.quality.arrival_audits import quarantine_dropped_arrivals
from landfall.storage import files
from landfall.storage.scratch import materialize
from tests.comparing import assert_tables_equal, sorted_tuples
from tests.made_up import make_airport, make_arrival, city

JANUARY = [make_arrival(), make_arrival(), make_arrival(i94addr="BB")]
FEBRUARY = [make_arrival(file_month=2, i94mon=2.0), make_arrival(file_month=2)]
PLACES = {"cities": [city(), city(state_code="BB")], "airports": [make_airport()]}


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


def stored_files(warehouse: Warehouse, *table_names: str) -> set[Path]:
    return {
        path
        for name in table_names
        for path in Path(warehouse.tables[name].path).rglob("*")
    }


def counts(fact_df) -> list[tuple]:
    return sorted_tuples(fact_df.select("month", "state_code", "number_immigrants"))


def fail_on_nth_call(n: int, func):
    call_counter = iter(range(1, 1000))

    def wrapper(*args):
        if next(call_counter) == n:
            raise InterruptedError
        return func(*args)

    return wrapper


def test_partial_rebuild_preserves_other_months(spark, tables_of, warehouse):
    def build_and_count(rows: list[dict]) -> int:
        return dimensions.build_arrivals_dimension(
            spark, tables_of(arrivals=rows), warehouse.folder
        ).count()

    assert build_and_count(JANUARY + FEBRUARY) == 5
    assert build_and_count(FEBRUARY[:1]) == 4
    assert build_and_count([make_arrival(file_month=2, i94addr=None)]) == 3


def test_checks_detect_corrupt_fact_without_modifying_tables(
    spark, tables_of, warehouse
):
    rows = [make_arrival(i94yr=float(year)) for year in range(1990, 2020)]
    fact_df = facts.build_fact_table(
        spark, tables_of(arrivals=rows, **PLACES), warehouse.folder
    )
    corrupt_df = fact_df.selectExpr(
        "* EXCEPT (number_immigrants, origin_country)", "0L number_immigrants"
    )
    warehouse.fact.overwrite(
        materialize(corrupt_df.selectExpr("*", "string(NULL) AS origin_country"))
    )
    files_before = stored_files(warehouse, *warehouse.tables)

    for check, failure_condition, expected_failures in [
        (facts.check_fact_nulls, "origin_country_is_null", 1),
        (facts.check_fact_zero_totals, "is_zero", 1),
        (facts.check_fact_integrity, "lost", 30),
        (facts.reconcile_fact_with_arrivals, "fact_sum < arrivals", 30),
    ]:
        assert (
            check(spark, warehouse.folder).where(failure_condition).count()
            == expected_failures
        )
        assert (
            spark.read.parquet(f"{warehouse.folder}/checks/{check.__name__}")
            .where(failure_condition)
            .count()
            == expected_failures
        )
    assert stored_files(warehouse, *warehouse.tables) == files_before


def test_fact_rebuild_preserves_corrected_arrivals(spark, tables_of, warehouse):
    facts.build_fact_table(
        spark, tables_of(arrivals=JANUARY + FEBRUARY, **PLACES), warehouse.folder
    )
    reload_arrivals_month(spark, tables_of(arrivals=JANUARY[:1]), warehouse.folder, 1)
    files_before = stored_files(warehouse, *warehouse.dimensions)
    assert counts(facts.build_fact_before_month(spark, warehouse.folder)) == [
        (1, "AA", 2)
    ]
    assert counts(facts.build_fact_from_stored_dimensions(spark, warehouse.folder)) == [
        (1, "AA", 2),
        (2, "AA", 1),
    ]
    assert stored_files(warehouse, *warehouse.dimensions) == files_before


def test_fact_build_error_lists_missing_dimensions(spark, tables_of, warehouse):
    dimensions.build_airports_dimension(spark, tables_of(**PLACES), warehouse.folder)
    with pytest.raises(
        FileNotFoundError, match="lacks the table arrivals and the table demographics$"
    ):
        facts.build_fact_from_stored_dimensions(spark, warehouse.folder)


def test_refresh_isolates_readers_applies_corrections_and_passes_checks(
    spark, tables_of, warehouse
):
    snapshot_df = refresh_fact_monthly(
        spark, tables_of(arrivals=JANUARY, **PLACES), warehouse.folder
    )
    new_tables = tables_of(
        arrivals=[
            *JANUARY[:1],
            *FEBRUARY,
            make_arrival(file_month=3),
            make_arrival(file_month=4),
        ]
    )
    assert counts(refresh_fact_monthly(spark, new_tables, warehouse.folder)) == [
        (1, "AA", 5),
        (2, "AA", 1),
    ]
    assert counts(snapshot_df) == [(1, "AA", 2)]

    refresh_fact_monthly(spark, new_tables, warehouse.folder, corrected_files=[1])
    warehouse.create_views()
    assert counts(spark.table("fact")) == [(1, "AA", 4), (2, "AA", 1)]
    assert all(result.passed for result in warehouse.check())


def test_dimension_change_refreshes_fact_without_reading_arrivals(
    spark, tables_of, warehouse
):
    old_tables = tables_of(arrivals=JANUARY + FEBRUARY, **PLACES)
    new_places = {
        "cities": [city(state_code="BB", median_age=20.0)],
        "airports": [make_airport(iso_region="US-BB")] * 2,
    }
    new_tables = tables_of(arrivals=JANUARY + FEBRUARY, **new_places)
    original_fact_df = refresh_fact_monthly(spark, old_tables, warehouse.folder)
    # Deliberately corrupt the stored arrivals so that reading them would fail.
    for path in Path(warehouse.arrivals.path).rglob("*.parquet"):
        path.write_text("no longer Parquet")

    assert counts(
        refresh_fact_after_dimension_change(
            spark, new_tables, warehouse.folder, "airports"
        )
    ) == [(1, "BB", 2)]
    refresh_fact_after_dimension_change(
        spark, new_tables, warehouse.folder, "demographics"
    )
    assert_tables_equal(
        warehouse.fact.read(), facts.build_fact_table(spark, new_tables)
    )
    refresh_fact_after_dimension_change(
        spark, old_tables, warehouse.folder, "demographics"
    )
    assert_tables_equal(
        refresh_fact_after_dimension_change(
            spark, old_tables, warehouse.folder, "airports"
        ),
        original_fact_df,
    )


def test_monthly_update_is_resumable_idempotent_and_applies_corrections(
    spark, tables_of, warehouse, monkeypatch
):
    tables = tables_of(
        arrivals=[*JANUARY, *FEBRUARY, make_arrival(i94res=5.0)], **PLACES
    )
    dimensions.build_airports_dimension(spark, tables, warehouse.folder)
    dimensions.build_demographics_dimension(spark, tables, warehouse.folder)
    update_warehouse_monthly(spark, tables, warehouse.folder, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "store_fact", fail_on_nth_call(1, None))
        update_warehouse_monthly(spark, tables, warehouse.folder, 2)
    for _ in range(2):
        update_warehouse_monthly(spark, tables, warehouse.folder, 2)
    log_df = update_warehouse_monthly(
        spark, tables_of(), warehouse.folder, 1, corrected=True
    )
    assert [tuple(row) for row in log_df.collect()] == [
        (1, False, 4, 2, 3, 1, 0, 0, False),
        (2, False, 6, 3, 5, 1, 0, 0, False),
        (1, True, 2, 2, 2, 0, 0, 0, True),
    ]
    assert counts(warehouse.fact.read()) == [(1, "AA", 1), (2, "AA", 1)]


@pytest.mark.parametrize("stop_at_move", [2, 3, 4])
def test_replay_resumes_after_failure_on_any_file_move(
    spark, tables_of, warehouse, monkeypatch, stop_at_move
):
    recoverable_rows = [make_arrival(cicid=1.0, i94addr=" aa")] * 2 + [
        make_arrival(cicid=2.0, i94port="p02 ", i94res=5.0, file_month=2)
    ]
    unrecoverable_rows = [
        make_arrival(i94addr="aa", i94res=None),
        make_arrival(i94addr="aa", i94port="x"),
        make_arrival(i94addr=None),
    ]
    tables = tables_of(
        arrivals=[make_arrival(), *recoverable_rows, *unrecoverable_rows]
    )
    dimensions.build_arrivals_dimension(spark, tables, warehouse.folder)
    quarantine_dropped_arrivals(spark, tables, warehouse.folder)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", fail_on_nth_call(stop_at_move, files.move))
        replay_quarantined_arrivals(spark, tables_of(), warehouse.folder)

    for _ in range(2):
        recovered_df = replay_quarantined_arrivals(spark, tables_of(), warehouse.folder)
        actual = sorted_tuples(
            recovered_df.select(
                "id", "origin_country", "city_code", "state_code", "file_month"
            )
        )
        assert actual == [(1, "NORLAND", "P01", "AA", 1)] * 2 + [
            (2, None, "P02", "AA", 2)
        ]
    assert warehouse.arrivals.read().count() == 4
    quarantine_df = spark.read.parquet(f"{warehouse.folder}/quarantine")
    assert sorted_tuples(quarantine_df.select("i94addr", "i94port")) == [
        ("aa", "P01"),
        ("aa", "x"),
        (None, "P01"),
    ]


def test_airport_history_tracks_updates_deletes_and_reinserts(
    spark, tables_of, warehouse
):
    def merge_snapshot(edition: int, **names_by_ident: str | None) -> list[tuple]:
        rows = [
            make_airport(ident=ident, name=name, elevation_ft=f"1.{'0' * edition}")
            for ident, name in names_by_ident.items()
        ]
        history_df = build_airport_history(
            spark, tables_of(airports=rows), warehouse.folder, edition
        )
        return sorted_tuples(
            history_df.select("ident", "valid_from", "valid_to", "end_reason", "name")
        )

    merge_snapshot(1, A=None, B="Old", C="Gone")
    assert merge_snapshot(3, A=None, B="old") == merge_snapshot(3, A="not read")
    assert merge_snapshot(4, A=None, B="old", C="Gone") == [
        ("A", 1, None, None, None),
        ("B", 1, 3, "changed", "Old"),
        ("B", 3, None, None, "old"),
        ("C", 1, 3, "removed", "Gone"),
        ("C", 4, None, None, "Gone"),
    ]
    with pytest.raises(ValueError, match="after edition 4"):
        merge_snapshot(2)
