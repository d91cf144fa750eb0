"""Test reports with no plain SQL equivalent against brute force or error bounds, plus some worked examples."""

import math
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import pytest

from landfall.reports import admissions, airports, estimates, ports, stays
from tests import brute_force
from tests.comparing import sql_rows, sorted_tuples
from tests.made_up import make_airport, make_arrival, day, read_rows


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_traveller_linkage_matches_connected_components(spark, folder):
    rows = [row for row in read_rows(folder, "i94_arrivals") if row["admnum"]]
    edges = [
        (row["admnum"], row["insnum"])
        for row in rows
        if re.fullmatch("[0-9]+", row["insnum"] or "")
    ]
    expected = []
    for component in brute_force.components({row["admnum"] for row in rows}, edges):
        admnums = [node for node in component if isinstance(node, int)]
        expected += [
            (admnum, min(admnums), len(admnums), len(component) - len(admnums))
            for admnum in admnums
        ]
    assert sorted(
        sorted_tuples(admissions.link_traveller_records(spark, folder))
    ) == sorted(expected)


def test_port_scores_match_brute_force_pagerank(spark, folder):
    port_codes = [row["port_code"] for row in read_rows(folder, "port_codes")]
    entries = sorted(
        sql_rows(
            folder,
            "SELECT admnum, arrival_date, port_code FROM latest_records",
            "latest_records",
        )
    )
    transitions = [
        (a[2], b[2]) for a, b in pairwise(entries) if a[0] == b[0] and a[2] != b[2]
    ]
    edges = [
        edge for edge in transitions if edge[0] in port_codes and edge[1] in port_codes
    ]
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in edges) for endpoint in (0, 1)
    )

    actual = sorted_tuples(admissions.rank_ports_by_reentry(spark, folder))
    assert sorted(row[:3] for row in actual) == sorted(
        (port, out_degree[port], in_degree[port]) for port in port_codes
    )
    expected_scores = brute_force.pagerank(port_codes, Counter(edges), 0.85)
    assert {row[0]: row[3] for row in actual} == pytest.approx(
        expected_scores, rel=1e-9
    )


def test_airport_clusters_match_brute_force(spark, folder):
    query = """
        SELECT ident, longitude, latitude FROM parsed_sites
        WHERE two_numbers AND abs(longitude) <= 180 AND abs(latitude) <= 90 AND (longitude <> 0 OR latitude <> 0)"""
    positions = {row[0]: row[1:] for row in sql_rows(folder, query, "parsed_sites")}
    assert sorted(
        sorted_tuples(airports.cluster_duplicate_airports(spark, folder))
    ) == brute_force.clusters(positions, 0.5)


def test_approx_distinct_admissions_are_within_tolerance(spark, folder):
    groups = defaultdict(list)
    query = (
        "SELECT state_code, file_month, admnum FROM usable_arrivals WHERE admnum <> 0"
    )
    for state, month, admnum in sql_rows(folder, query, "usable_arrivals"):
        groups[state, month].append(admnum)

    actual = sorted_tuples(estimates.approx_distinct_admissions(spark, folder))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(admnums) for key, admnums in groups.items()
    }
    for state, month, _, monthly_estimate, ytd_estimate in actual:
        ytd_admnums = {
            admnum
            for file_month in range(month + 1)
            for admnum in groups.get((state, file_month), ())
        }
        assert monthly_estimate == pytest.approx(
            len(set(groups[state, month])), rel=0.05, abs=1
        )
        assert ytd_estimate == pytest.approx(len(ytd_admnums), rel=0.05, abs=1)


def test_year_to_date_estimate_accumulates_from_stored_sketches(
    spark, tables_of, tmp_path
):
    for month, admnums in [(1, [1, 2, 2]), (2, [2, 3]), (2, [2, 3])]:
        input_dir = tables_of(
            arrivals=[
                make_arrival(file_month=month, admnum=admnum) for admnum in admnums
            ]
        )
        actual_df = estimates.approx_distinct_admissions(
            spark, input_dir, str(tmp_path / "output")
        )
    assert sorted_tuples(actual_df) == [("AA", 1, 3, 2, 2), ("AA", 2, 2, 2, 3)]


def test_sample_covers_every_file_month_and_state(spark, folder):
    query = "SELECT DISTINCT file_month, id, state_code, port_code, visa_code FROM usable_arrivals"
    records = sql_rows(folder, query, "usable_arrivals")
    stratum_sizes = Counter((row[0], row[2]) for row in records)

    sample = sorted_tuples(estimates.sample_arrivals_stratified(spark, folder))
    assert len({row[:5] for row in sample} & set(records)) == len(sample)
    assert Counter((row[0], row[2], *row[5:]) for row in sample) == {
        (*stratum, n, n / math.ceil(n / 100)): math.ceil(n / 100)
        for stratum, n in stratum_sizes.items()
    }


def test_overlapping_stays_are_merged(spark, tables_of):
    intervals = [("01", "20"), ("02", "03"), ("20", "22"), ("23", "23")]
    rows = [
        make_arrival(admnum=5, arrdate=day(f"2016-03-{a}"), depdate=day(f"2016-03-{b}"))
        for a, b in intervals * 2
    ]
    assert sorted(
        sorted_tuples(admissions.merged_stay_periods(spark, tables_of(arrivals=rows)))
    ) == [
        (5, date(2016, 3, 1), date(2016, 3, 22), 21, 3),
        (5, date(2016, 3, 23), date(2016, 3, 23), 0, 1),
    ]


@pytest.mark.parametrize("hot_above", [0, 5, 100])
def test_duplicate_and_invalid_stays_are_ignored_at_any_hot_key_threshold(
    spark, tables_of, monkeypatch, hot_above
):
    def make_stay(admnum: int | None, start: int, end: int) -> dict:
        return make_arrival(
            admnum=admnum,
            arrdate=day(f"2016-03-{start:02d}"),
            depdate=day(f"2016-03-{end:02d}"),
        )

    monkeypatch.setattr("landfall.operators.skew.ROWS_PER_SALT", hot_above)
    rows = [
        make_stay(5, 1, 9),
        make_stay(5, 1, 3),
        make_stay(5, 4, 9),
        make_stay(5, 10, 12),
        make_stay(5, 10, 10),
        make_stay(-6, 1, 3),
    ]
    rows += [
        make_stay(-6, 1, 4),
        make_stay(None, 1, 3),
        make_stay(0, 1, 3),
        make_stay(5, 20, 19),
    ]
    rows += [
        make_stay(5, 1, 30) | {column: invalid}
        for column in ("arrdate", "depdate")
        for invalid in (None, math.nan, -1.0, 50001.0)
    ]
    assert sorted(
        sorted_tuples(
            admissions.merged_stay_periods(spark, tables_of(arrivals=rows * 2))
        )
    ) == [
        (-6, date(2016, 3, 1), date(2016, 3, 4), 3, 2),
        (5, date(2016, 3, 1), date(2016, 3, 9), 8, 3),
        (5, date(2016, 3, 10), date(2016, 3, 12), 2, 2),
    ]


def test_open_stays_are_censored_at_reporting_date(spark, tables_of):
    rows = [
        make_arrival(arrdate=day("2017-03-01"), depdate=day(f"2017-03-{end}"))
        for end in ("03", "11")
    ]
    rows += [
        make_arrival(arrdate=day("2017-03-26"), depdate=None),
        make_arrival(arrdate=day("2016-01-01"), depdate=None),
    ]
    curve = sorted(
        sorted_tuples(stays.departure_curves(spark, tables_of(arrivals=rows)))
    )
    assert curve == [(2, 2, 4, 1, 0.75), (2, 10, 2, 1, 0.375)]


def test_zero_arrival_day_at_busy_port_is_flagged_as_anomaly(spark, tables_of):
    arrival_dates = [
        day("2016-01-01") + offset for offset in range(366) if offset != 100
    ]
    rows = [
        make_arrival(arrdate=arrival_date)
        for arrival_date in arrival_dates
        for _ in range(4)
    ]
    actual = sorted_tuples(ports.port_daily_anomalies(spark, tables_of(arrivals=rows)))
    assert actual == [("P01", date(2016, 4, 10), 0, 4.0, 1.0, -4.0)]


def test_nearest_large_airport_is_null_when_none_exist(spark, tables_of):
    input_dir = tables_of(airports=[make_airport(ident="LONE", type="small_airport")])
    assert sorted_tuples(airports.nearest_large_airport(spark, input_dir)) == [
        ("LONE", None, None, False)
    ]
