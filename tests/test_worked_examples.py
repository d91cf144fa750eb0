"""Tests that compare reports on small datasets with hand-calculated results."""

from landfall.quality.arrival_audits import (
    audit_code_lookups,
    monthly_mix_drift,
    repeated_arrivals_report,
)
from landfall.quality.place_audits import audit_state_profiles
from landfall.reports.origins import origin_monthly_growth
from landfall.reports.ports import port_filing_delays
from landfall.reports.stays import overstay_rates
from landfall.reports.travellers import arrivals_cube
from tests.comparing import sorted_tuples
from tests.made_up import make_arrival, city, day


def test_overstay_rates(spark, tables_of):
    departure_dates = ["2016-04-09", "2016-04-10", "2016-04-14", "2017-04-01"]
    rows = [
        make_arrival(dtaddto="04092016", depdate=day(date_str))
        for date_str in departure_dates
    ] + [make_arrival(depdate=None)]
    not_due_rows = [
        make_arrival(dtaddto=date_str, depdate=None)
        for date_str in ("D/S", "03312017", "02302016")
    ]
    assert sorted_tuples(
        overstay_rates(spark, tables_of(arrivals=rows + not_due_rows))
    ) == [("NORLAND", "TR", 5, 1, 2, 2, 80, 3)]


def test_monthly_growth_crosses_year_boundary(spark, tables_of):
    rows = (
        [make_arrival(i94yr=2015.0, i94mon=12.0)] * 2
        + [make_arrival()] * 3
        + [make_arrival(i94mon=3.0), make_arrival(i94mon=13.0)]
    )
    growth_df = origin_monthly_growth(
        spark, tables_of(arrivals=rows + [make_arrival(i94res=5.0, i94mon=3.0)] * 2)
    )
    assert growth_df.count() == 36
    assert sorted_tuples(
        growth_df.where(
            "origin_country = 'NORLAND' AND year = 2016 AND month <= 3"
        ).drop("origin_country")
    ) == [
        (2016, 1, 3, 50.0, 3, 1),
        (2016, 2, 0, -100.0, 3, 1),
        (2016, 3, 1, None, 4, 2),
    ]


def test_drift_compares_with_previous_available_file(spark, tables_of):
    rows = [make_arrival(i94port=port) for port in ("P01", "P01", "P01", "P02")]
    rows += [make_arrival(i94port=port, file_month=3) for port in ("P01", None)]
    drift = {
        row[1]: (row[0], *row[2:])
        for row in sorted_tuples(monthly_mix_drift(spark, tables_of(arrivals=rows)))
    }
    assert drift.pop("i94port") == (3, (0.25 + 0.25 + 0.5) / 2, 1, 1)
    assert drift == dict.fromkeys(
        ["i94res", "i94addr", "i94mode", "i94visa"], (3, 0, 0, 0)
    )


def test_cube_distinguishes_null_values_from_totals(spark, tables_of):
    rows = [
        make_arrival(),
        make_arrival(),
        make_arrival(i94visa=None, i94res=102.0),
        make_arrival(i94addr=None),
    ]
    cube = sorted_tuples(arrivals_cube(spark, tables_of(arrivals=rows)))
    assert len(cube) == 8 * 2 + 8
    assert [row for row in cube if row[0] in (13, 15)] == [
        (13, None, None, 2, None, 2, 1),
        (13, None, None, None, None, 1, 1),
        (15, None, None, None, None, 3, 2),
    ]


def test_duplicates_are_detected_across_all_files(spark, tables_of):
    january_rows = [make_arrival(admnum=5, cicid=1.0)] * 2 + [
        make_arrival(admnum=5, cicid=2.0),
        make_arrival(admnum=0, cicid=3.0),
    ]
    february_rows = [
        make_arrival(admnum=5, file_month=2),
        make_arrival(admnum=5, file_month=2, arrdate=day("2016-01-01")),
    ]
    actual = sorted_tuples(
        repeated_arrivals_report(
            spark, tables_of(arrivals=january_rows + february_rows)
        )
    )
    assert actual == [(1, 4, 1, 1, 1, 1, 0), (2, 2, 0, 0, 1, 0, 1)]


def test_lookup_usage(spark, tables_of):
    audit_df = audit_code_lookups(
        spark,
        tables_of(arrivals=[make_arrival(), make_arrival(i94cit=102.0, i94port="p01")]),
    )
    actual = {
        row.code: (row.uses, row.padded, row.codes_with_label)
        for row in audit_df.collect()
    }
    expected = {
        "AA": (2, False, 1),
        "P01": (1, True, 2),
        "P04": (0, False, 1),
        "101": (3, False, 2),
    }
    assert {code: actual[code] for code in expected} == expected


def test_state_profile_omits_cities_missing_the_highest_coverage_race(spark, tables_of):
    rows = [
        city(total_population=3000),
        city(city="Brook", race="Asian", total_population=1000),
    ]
    assert sorted_tuples(audit_state_profiles(spark, tables_of(cities=rows))) == [
        ("AA", 2, 4000, 3000, -25.0)
    ]


def test_filing_delays_exclude_invalid_dates(spark, tables_of):
    filing_dates = ["20160110", "20160112", "20160120", "20160109", "never"]
    actual = sorted_tuples(
        port_filing_delays(
            spark,
            tables_of(
                arrivals=[make_arrival(dtadfile=date_str) for date_str in filing_dates]
            ),
        )
    )
    assert actual == [("P01", 5, 3, 4.0, 2, 10, 10)]
