from datetime import date
from fractions import Fraction
from pathlib import Path

import pytest

from landfall.catalog import batch_jobs, stream_jobs
from landfall.cli import build_parser, main
from tests.comparing import sorted_tuples
from tests.made_up import make_airport, make_arrival, city, write_delivery


def test_every_job_has_subcommand_with_help(capsys):
    parser = build_parser()
    for name in [*batch_jobs(), *stream_jobs()]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_options_are_parsed_as_job_parameter_types():
    parse_args = build_parser().parse_args
    assert parse_args(
        ["refresh_daily_dashboard", "in", "--filed-through", "2016-05-01"]
    ).filed_through == [date(2016, 5, 1)]
    assert parse_args(
        ["frequent_travel_patterns", "in", "--min-support", "0.01"]
    ).min_support == Fraction(1, 100)
    assert (
        parse_args(["reload_arrivals_month", "in", "out", "4", "--strict"]).file_month
        == 4
    )


def test_build_check_and_query(spark, tmp_path, capsys):
    raw_dir, _ = write_delivery(
        tmp_path / "raw",
        [make_arrival(), make_arrival(i94res=5.0, file_month=2)],
        [city()],
        [make_airport()],
    )
    output_dir = str(tmp_path / "output")
    result_dir = str(tmp_path / "saved")
    assert (
        main(
            [
                "run_star_schema",
                raw_dir,
                "--months",
                "1",
                "2",
                "--output-dir",
                output_dir,
            ]
        )
        == 0
    )
    assert "check_fact_integrity" in capsys.readouterr().out
    assert main(["check", output_dir]) == 1
    assert (
        main(
            [
                "sql",
                output_dir,
                "SELECT sum(number_immigrants) AS n FROM fact",
                "--save",
                result_dir,
            ]
        )
        == 0
    )
    assert sorted_tuples(spark.read.parquet(result_dir)) == [(2,)]


def test_reconciliation_detects_mismatch_missed_by_standard_checks(
    spark, tmp_path, tables_of
):
    data_dir = tables_of(
        arrivals=[make_arrival(), make_arrival(i94addr="BB")],
        cities=[city()],
        airports=[make_airport()],
    )
    output_dir = str(tmp_path / "output")
    main(["build_fact_table", data_dir, "--output-dir", output_dir])
    assert (
        main(["check", output_dir]),
        main(["check", output_dir, "--reconcile"]),
    ) == (0, 1)


def test_stream_processes_available_data_and_terminates(spark, tmp_path, capsys):
    raw_dir, _ = write_delivery(tmp_path / "raw", [make_arrival()])
    assert (
        main(
            [
                "stream_arrivals_dimension",
                raw_dir,
                f"{raw_dir}/arrivals",
                str(tmp_path / "output"),
            ]
        )
        == 0
    )
    assert "NORLAND" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in [*batch_jobs(), *stream_jobs()] if f"`{name}`" not in readme
    ] == []
