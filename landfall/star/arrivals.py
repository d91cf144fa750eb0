"""Cast, clean and decode arrival records. These transformations are shuffle-free and support streaming."""

from pyspark.sql import DataFrame

from landfall.functions.codes import OTHER_STATE, TRAVEL_MODES, VISA_CATEGORIES, decode
from landfall.functions.parsing import (
    parse_compact_date,
    parse_numeric_date,
    truncate_to_integer,
)
from landfall.operators.grouping import summarise, with_columns
from landfall.sources.lookups import Lookups
from landfall.sources.schemas import make_schema

ARRIVALS_DIMENSION_SCHEMA = make_schema(
    id="bigint",
    year="int",
    month="int",
    origin_country="string",
    city_code="string",
    city="string",
    state_code="string",
    state="string",
    file_month="int",
)

MAX_AGE = 120

_TYPED_COLUMNS = {
    "id": truncate_to_integer("cicid", "bigint"),
    "year": truncate_to_integer("i94yr"),
    "month": truncate_to_integer("i94mon"),
    "origin_code": truncate_to_integer("i94res"),
    "citizenship_code": truncate_to_integer("i94cit"),
    "port_code": "i94port",
    "state_code": "i94addr",
    "mode_code": truncate_to_integer("i94mode"),
    "visa_code": truncate_to_integer("i94visa"),
    "stated_age": truncate_to_integer("i94bir"),
    "birth_year": truncate_to_integer("biryear"),
    "arrival_date": parse_numeric_date("arrdate"),
    "departure_date": parse_numeric_date("depdate"),
    "filed_date": parse_compact_date("dtadfile", "yyyyMMdd"),
    "allowed_until": parse_compact_date("dtaddto", "MMddyyyy"),
}


def typed_arrivals(raw_df: DataFrame) -> DataFrame:
    """Add integer and date columns with readable names, keeping all raw rows and columns.

    ``age`` is the stated age if it is in the valid range, and ``stay_days`` is the length of a completed stay.
    Spark prunes any columns that are not used downstream.
    """
    typed_df = raw_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _TYPED_COLUMNS.items())
    )
    return typed_df.selectExpr(
        "*",
        f"CASE WHEN stated_age >= 0 AND stated_age <= {MAX_AGE} THEN stated_age END AS age",
        "CASE WHEN departure_date >= arrival_date THEN datediff(departure_date, arrival_date) END AS stay_days",
    )


def usable_arrivals(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return typed rows with a non-null origin and a known destination state and port. Duplicates are kept."""
    return lookups.keep_listed(
        _get_arrivals_with_origin(raw_df), "state_code", "port_code"
    )


def _get_arrivals_with_origin(raw_df: DataFrame) -> DataFrame:
    # The predicate on the raw column is logically redundant, but it is the one that is pushed down to the scan.
    return typed_arrivals(raw_df).where(
        "i94res IS NOT NULL AND origin_code IS NOT NULL"
    )


def count_arrivals(arrivals_df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and return the row count as ``arrivals``."""
    return summarise(arrivals_df, keys, arrivals="count(*)")


def arrivals_dimension(
    raw_df: DataFrame, lookups: Lookups, strict: bool = False, trim_labels: bool = False
) -> DataFrame:
    """Return one decoded row per usable arrival.

    With ``strict``, an unknown origin code fails the job. With ``trim_labels``, spaces around labels are trimmed.
    """
    decoded_df = lookups.with_country(
        lookups.with_city(lookups.with_state_name(_get_arrivals_with_origin(raw_df)))
    )
    if strict:
        error_expr = "raise_error(concat('Unlisted origin code ', origin_code))"
        decoded_df = with_columns(
            decoded_df, origin_country=f"coalesce(origin_country, {error_expr})"
        )
    if trim_labels:
        decoded_df = with_columns(
            decoded_df,
            **{
                label: f"trim({label})" for label in ("origin_country", "city", "state")
            },
        )
    return decoded_df.withColumnRenamed("port_code", "city_code").selectExpr(
        *ARRIVALS_DIMENSION_SCHEMA.names
    )


def arrival_details(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Decode every raw row, including the dates and traveller attributes that the dimension omits."""
    decoded_df = lookups.with_country(
        lookups.mark_listed(typed_arrivals(raw_df), "state_code")
    )
    return lookups.with_country(
        decoded_df, "citizenship_code", "citizenship"
    ).selectExpr(
        "id",
        "file_month",
        "arrival_date",
        "departure_date",
        "stay_days",
        "filed_date",
        "allowed_until",
        f"{decode('mode_code', TRAVEL_MODES)} AS travel_mode",
        f"{decode('visa_code', VISA_CATEGORIES)} AS visa_category",
        "citizenship",
        "origin_country",
        "age",
        "gender",
        f"if(state_code_listed OR state_code IS NULL, state_code, '{OTHER_STATE}') AS state_code",
    )
