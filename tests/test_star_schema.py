"""Example-based tests for the dimensions, the fact table and its quality checks, and the end-to-end pipeline."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from landfall.plain_sql import load_sql
from landfall.plans import dimensions
from landfall.plans.star_schema import run_star_schema
from landfall.plans.warehouse import Warehouse
from landfall.quality import checks
from landfall.session import create_session, with_settings
from landfall.sources import RawFiles
from landfall.star.dataset import Dataset
from landfall.star.fact import FACT_ORDER
from tests import made_up
from tests.comparing import assert_tables_equal, run_sql, sorted_tuples
from tests.made_up import make_airport, make_arrival, city
from tests.task_metrics import measure_peak_task_metrics


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory) -> Warehouse:
    """Build a warehouse covering four states.

    AA has two large airports (one duplicated), BB has one, CC has none, and DD has no demographic profile.
    """
    input_dir = made_up.write_tables(
        tmp_path_factory.mktemp("star"),
        arrivals=[
            make_arrival(i94addr=state)
            for state in ("AA", "AA", "AA", "BB", "CC", "DD")
        ],
        cities=[city(state_code=state) for state in ("AA", "BB", "CC")],
        airports=[make_airport(name=name) for name in ("North", "South", "South")]
        + [
            make_airport(name="Only", iso_region="US-BB"),
            make_airport(iso_region="US-DD"),
        ]
        + [make_airport(iso_region="US-CC", type="medium_airport")],
    )
    dwh = Warehouse(spark)
    dwh.build_dimensions(Dataset(spark, input_dir))
    assert dwh.build_fact() == 3
    return dwh


def test_arrivals_require_origin_and_known_state_and_port(spark, tables_of):
    invalid = [
        make_arrival(i94addr=None),
        make_arrival(i94res=None),
        make_arrival(i94addr="aa"),
        make_arrival(i94port=None),
    ]
    valid = [
        make_arrival(cicid=1.0, i94res=103.0, i94addr="BB"),
        make_arrival(cicid=2.0, i94res=12345.0, i94mon=13.0),
    ]
    assert sorted_tuples(
        dimensions.build_arrivals_dimension(spark, tables_of(arrivals=invalid + valid))
    ) == [
        (1, 2016, 1, "INVALID: WESTMARK", "P01", "ASHFORD   ", "BB", "Birch (State)"),
        (2, 2016, 13, None, "P01", "ASHFORD   ", "AA", "Alder"),
    ]


def test_arrivals_dimension_supports_append_and_label_trimming(
    spark, tables_of, tmp_path
):
    input_dir = tables_of(arrivals=[make_arrival()])
    output_dir = str(tmp_path / "out")
    dimensions.build_arrivals_dimension(spark, input_dir, output_dir)
    arrivals_df = dimensions.build_arrivals_dimension(
        spark, input_dir, output_dir, trim_labels=True, append=True
    )
    assert sorted(row.city for row in arrivals_df.collect()) == [
        "ASHFORD",
        "ASHFORD   ",
    ]


def test_storing_arrivals_does_not_increase_peak_task_memory(
    spark, tmp_path, tables_of
):
    dataset = Dataset(
        spark,
        tables_of(
            arrivals=[make_arrival(file_month=i % 12 + 1) for i in range(60_000)]
        ),
    )
    dwh = Warehouse(spark)
    read_metrics = measure_peak_task_metrics(
        spark,
        tmp_path,
        dataset.arrivals_dimension().write.format("noop").mode("append").save,
    )
    write_metrics = measure_peak_task_metrics(
        spark, tmp_path, lambda: dwh.store_arrivals(dataset)
    )
    assert write_metrics.memory_bytes <= read_metrics.memory_bytes
    assert write_metrics.claimed_bytes <= read_metrics.claimed_bytes
    assert (
        sorted_tuples(dwh.arrivals.read().groupBy("file_month").count().select("count"))
        == [(5000,)] * 12
    )


def test_storing_arrivals_preserves_duplicates_and_null_months(spark, tables_of):
    rows = [
        make_arrival(cicid=1.0, file_month=month) for month in (None, *range(40))
    ] + [make_arrival(cicid=None, i94mon=None)]
    dwh = Warehouse(spark)
    assert dwh.store_arrivals(Dataset(spark, tables_of(arrivals=rows * 2))) == 84
    assert sorted(dwh.loaded_files()) == list(range(40))
    counts_df = dwh.arrivals.read().groupBy("id", "month", "file_month").count()
    assert set(sorted_tuples(counts_df)) == {
        (None, None, 1, 2),
        *((1, 1, month, 2) for month in (None, *range(40))),
    }


def test_failed_load_preserves_existing_arrivals(spark, tables_of):
    dwh = Warehouse(spark)
    dwh.store_arrivals(Dataset(spark, tables_of(arrivals=[make_arrival(cicid=1.0)])))
    invalid_dir = tables_of(
        arrivals=[make_arrival(cicid=2.0), make_arrival(file_month=2, i94res=12345.0)]
    )
    with pytest.raises(Exception, match="Unlisted origin code 12345"):
        dwh.store_arrivals(Dataset(spark, invalid_dir), strict=True)
    assert sorted_tuples(dwh.arrivals.read().select("id", "file_month")) == [(1, 1)]


def test_with_settings_inherits_session_config_without_mutating_it(spark, settings):
    partitions_key = "spark.sql.shuffle.partitions"
    timezone_key = "spark.sql.session.timeZone"
    settings({partitions_key: "3", timezone_key: "Asia/Tokyo"})
    df = with_settings(spark.range(2), {partitions_key: "7"})
    assert sorted_tuples(df) == [(0,), (1,)]
    assert [
        df.sparkSession.conf.get(key) for key in (partitions_key, timezone_key)
    ] == ["7", "Asia/Tokyo"]
    assert spark.conf.get(partitions_key) == "3"


def test_with_settings_clones_session_reused_with_different_config(spark):
    df = with_settings(create_session("another name").range(1), {})
    assert df.sparkSession.conf.get("spark.app.name") == "another name"
    checkpoint_dir = f"{spark.conf.get('spark.checkpoint.dir')}/joined"
    df = with_settings(
        create_session(
            "landfall tests", {"spark.checkpoint.dir": checkpoint_dir}
        ).range(1),
        {},
    )
    assert df.sparkSession.conf.get("spark.checkpoint.dir") == checkpoint_dir


def test_strict_mode_fails_on_unknown_origin_only_for_retained_rows(spark, tables_of):
    rows = [make_arrival(), make_arrival(i94res=12345.0, i94addr=None)]
    assert (
        dimensions.build_arrivals_dimension(
            spark, tables_of(arrivals=rows), strict=True
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="Unlisted origin code 12345"):
        dimensions.build_arrivals_dimension(
            spark, tables_of(arrivals=[make_arrival(i94res=12345.0)]), strict=True
        )


def test_strict_mode_fails_on_malformed_number_only_for_retained_airports(
    spark, tables_of
):
    rows = [
        make_airport(elevation_ft=None, coordinates=""),
        make_airport(elevation_ft="12f", iso_country="CA"),
    ]
    assert (
        dimensions.build_airports_dimension(
            spark, tables_of(airports=rows), strict=True
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="Malformed elevation_ft of airport BAD: 12f"):
        invalid_dir = tables_of(
            airports=[make_airport(ident="BAD", elevation_ft="12f")]
        )
        dimensions.build_airports_dimension(spark, invalid_dir, strict=True)


def test_demographics_use_best_covered_race_totals_only_for_known_states(
    spark, tables_of
):
    second_city = {
        "city": "Brook",
        "total_population": 3000,
        "male_population": 1600,
        "median_age": 30.0,
    }
    rows = [
        city(),
        city(race="Hispanic or Latino", race_count=200),
        city(**second_city, race_count=1300),
    ]
    rows = [
        row | {"number_of_veterans": None, "state_code": code}
        for row in rows
        for code in ("AA", "GG")
    ]
    rows += [city(state_code=None), city(state_code="BB", total_population=0)]
    assert sorted(
        sorted_tuples(
            dimensions.build_demographics_dimension(spark, tables_of(cities=rows))
        )
    ) == [
        ("Alder", "AA", 40.0, 50.0, 30.0, 0.0, 5.0, 0.0, 0.0, 5.0, 0.0, 50.0),
        ("Alder", "GG", 35.0, 50.0, 30.0, 0.0, 5.0, 0.0, 0.0, 0.0, 0.0, 50.0),
        ("Alder", "GG", 40.0, 40.0, 60.0, 0.0, 10.0, 0.0, 0.0, 20.0, 0.0, 0.0),
    ]


def test_views_expose_tables_and_fact_counts_repeat_per_airport(spark, warehouse):
    warehouse.create_views()
    fact_df = spark.sql("SELECT state_code, airport_name, number_immigrants FROM fact")
    assert sorted_tuples(fact_df) == [
        ("AA", "North", 3),
        ("AA", "South", 6),
        ("BB", "Only", 1),
    ]
    assert [
        spark.table(name).count() for name in ("arrivals", "demographics", "airports")
    ] == [6, 3, 6]


def test_new_fact_table_passes_standard_checks(warehouse, caplog):
    with caplog.at_level(logging.INFO, "landfall"):
        assert [result.passed for result in warehouse.check()] == [True] * 3
    assert caplog.text.count("PASS") == 3


def test_null_check_detects_nulls(warehouse, caplog):
    corrupted_df = warehouse.fact.read().selectExpr(
        "* EXCEPT (state)", "nullif(state, 'Alder') AS state"
    )
    result = checks.null_patterns(corrupted_df)
    assert (result.passed, result.faults) == (False, 2)
    assert sorted_tuples(result.failing) == [(False, False, False, False, True, 2)]
    assert "check_fact_nulls: FAIL" in caplog.text


def test_checks_detect_missing_arrivals_and_zero_totals(warehouse):
    zero_count_expr = "if(state_code = 'BB', 0, number_immigrants) AS number_immigrants"
    corrupted_df = warehouse.fact.read().selectExpr(
        "* EXCEPT (number_immigrants)", zero_count_expr
    )
    result = checks.integrity(warehouse.arrivals.read(), corrupted_df)
    assert sorted_tuples(result.failing) == [
        (2016, 1, "BB", "Birch (State)", 1, 0, True)
    ]
    assert sorted_tuples(checks.zero_totals(corrupted_df).failing) == [
        ("BB", "Birch (State)", 0, True)
    ]


def test_reconciliation_detects_states_missing_from_fact_table(warehouse):
    result = checks.reconciliation(
        **{name: table.read() for name, table in warehouse.tables.items()}
    )
    statuses = dict(sorted_tuples(result.rows.select("state_code", "status")))
    assert statuses == {
        "AA": "inflated",
        "BB": "exact",
        "CC": "no_airport",
        "DD": "no_profile",
    }
    assert (result.passed, result.faults) == (False, 2)


def test_interrupted_run_resumes_and_writes_expected_tables(
    spark, tmp_path, awkward_tables, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    source = RawFiles(
        spark,
        *made_up.write_delivery(tmp_path / "raw", **made_up.make_edge_case_rows()),
    )
    dwh = Warehouse(spark, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "store_fact", interrupt)
        run_star_schema(spark, source, dwh.folder, run_name="2016/12/05 07:00")
    initial_files = set(dwh.arrivals.read().inputFiles())

    report = sorted_tuples(
        run_star_schema(spark, source, dwh.folder, run_name="2016/12/05 07:00")
    )
    assert set(dwh.arrivals.read().inputFiles()) == initial_files
    assert (
        sorted_tuples(
            run_star_schema(spark, source, dwh.folder, run_name="2016/12/06 07:00")
        )
        == report
    )
    assert not set(dwh.arrivals.read().inputFiles()) & initial_files

    for name, table in dwh.tables.items():
        expected = run_sql(
            awkward_tables,
            load_sql("fact_table" if name == "fact" else f"{name}_dimension"),
        )
        assert_tables_equal(table.read(), expected)
        assert (name, len(expected), None) in report
    check_results = {item: passed for item, _, passed in report if passed is not None}
    assert check_results == {
        "check_fact_nulls": False,
        "check_fact_integrity": True,
        "check_fact_zero_totals": True,
    }

    fact_files = sorted(Path(dwh.fact.path).glob("*.parquet"))
    fact_rows = [row for path in fact_files for row in pq.read_table(path).to_pylist()]
    sort_keys = [
        [(row[name] is not None, row[name]) for name in FACT_ORDER] for row in fact_rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_build_all_dimensions_is_idempotent(spark, tmp_path, tables_of):
    input_dir = tables_of(
        arrivals=[make_arrival()] * 2,
        cities=[city()],
        airports=[make_airport(iso_region=None)],
    )
    for _ in range(2):
        summary = sorted_tuples(
            dimensions.build_all_dimensions(spark, input_dir, str(tmp_path / "out"))
        )
        assert summary == [
            ("airports", None, 1),
            ("arrivals", "AA", 2),
            ("demographics", "AA", 1),
        ]
