import math
from datetime import date

import pytest

from landfall.functions.codes import age_band, decode, is_one_of, literal
from landfall.functions.geo import great_circle_km
from landfall.functions.parsing import (
    parse_compact_date,
    parse_double,
    first_token,
    last_token,
    parse_numeric_date,
    truncate_to_integer,
)
from landfall.functions.ratios import percent


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, settings, request):
    """Return a function that evaluates a SQL expression for each value of ``x``. Runs with ANSI mode on and off."""
    settings({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(expression: str, sql_type: str, values) -> list:
        df = spark.createDataFrame(
            [(list(values),)], f"xs array<{sql_type}>"
        ).selectExpr("explode(xs) AS x")
        return [row[0] for row in df.selectExpr(expression).collect()]

    return evaluate_expression


def test_truncate_to_integer_rounds_toward_zero(evaluate):
    assert evaluate(
        truncate_to_integer("x"), "double", [582.0, 1.9, -1.9, 2.0**31 - 1]
    ) == [582, 1, -1, 2**31 - 1]
    assert evaluate(
        truncate_to_integer("x", "bigint"), "double", [2.0**40, 2.0**63]
    ) == [2**40, None]


def test_truncate_to_integer_returns_null_when_out_of_range(evaluate):
    assert set(
        evaluate(
            truncate_to_integer("x"),
            "double",
            [None, math.nan, math.inf, 2.0**31, -(2.0**31)],
        )
    ) == {None}


def test_parse_numeric_date(evaluate):
    expected = [date(1960, 1, 1), date(2016, 1, 1), date(2096, 11, 22)]
    assert (
        evaluate(parse_numeric_date("x"), "double", [-0.5, 20454.0, 50000.9])
        == expected
    )
    assert set(
        evaluate(parse_numeric_date("x"), "double", [-1.0, 50001.0, math.nan, None])
    ) == {None}


def test_parse_compact_date_requires_valid_eight_digit_date(evaluate):
    assert evaluate(parse_compact_date("x", "yyyyMMdd"), "string", ["20160229"]) == [
        date(2016, 2, 29)
    ]
    assert evaluate(parse_compact_date("x", "MMddyyyy"), "string", ["12312099"]) == [
        date(2099, 12, 31)
    ]
    malformed = [
        "20150229",
        "2016117",
        "20160110\n",
        "18991231",
        "21000101",
        "20160001",
        "D/S",
        "",
        None,
    ]
    assert set(evaluate(parse_compact_date("x", "yyyyMMdd"), "string", malformed)) == {
        None
    }


def test_parse_double_accepts_only_finite_decimal_strings(evaluate):
    assert evaluate(parse_double("x"), "string", [" 88 ", "-1.2e3", "+.5", "5."]) == [
        88,
        -1200,
        0.5,
        5,
    ]
    malformed = [
        "NaN",
        "inf",
        "12f",
        "1d",
        "1,250",
        "1e999",
        "0x1p3",
        "7\n",
        "\t7",
        ".",
        "",
        None,
    ]
    assert set(evaluate(parse_double("x"), "string", malformed)) == {None}


def test_first_and_last_token(evaluate):
    assert evaluate(
        last_token("x", "-"), "string", ["US-CA", "US-U-A", "CA", "US-"]
    ) == ["CA", "A", "CA", ""]
    assert evaluate(first_token("x", ","), "string", ["-101.47, 38.70", "43"]) == [
        "-101.47",
        "43",
    ]


def test_percent_returns_null_for_zero_or_null_denominator(evaluate):
    assert evaluate(percent("1", "x"), "bigint", [4, 0, None]) == [25, None, None]


def test_decoding(evaluate):
    labels = {"it's": "back\\slash ${env:HOME}"}
    assert evaluate(decode("x", labels, otherwise="x"), "string", ["it's", "kept"]) == [
        labels["it's"],
        "kept",
    ]
    assert evaluate(is_one_of("x", []), "int", [1]) == [False]
    assert evaluate(f"x = {literal(-3)}", "int", [-3]) == [True]
    assert evaluate(age_band("x"), "int", [0, 19, 89, 90, 120, None]) == [
        0,
        10,
        80,
        90,
        90,
        None,
    ]


def test_great_circle_km_handles_antipodal_points(evaluate):
    distances = evaluate(
        great_circle_km("-90", "0", "x", "0"), "double", [-90.0, 180.0, 90.0]
    )
    assert distances == pytest.approx([0, 6371 * math.pi / 2, 6371 * math.pi])
