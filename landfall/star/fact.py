"""The fact table: arrival counts by month, origin and state, joined to the state's profile and large airports.

Each count is repeated for every large airport in its state, so ``number_immigrants`` must not be summed across
airports. States without a profile or without a large airport are excluded.
"""

from functools import partial

from pyspark.sql import DataFrame

from landfall.operators.grouping import summarise
from landfall.operators.joins import broadcast_if_small
from landfall.operators.partitioning import repartition_by_range
from landfall.session import run_concurrently
from landfall.sources.schemas import make_schema
from landfall.star.airports import IS_LARGE
from landfall.star.demographics import RACE_COLUMNS, SHARE_SOURCE_COLUMNS
from landfall.storage.scratch import materialize_and_measure

# Maps each profile column of the fact table to its source column in the demographics dimension.
_PROFILE_COLUMNS = {name: name for name in ("median_age", *SHARE_SOURCE_COLUMNS)} | {
    f"percentage_{race}": race for race in RACE_COLUMNS
}

_ATTRIBUTE_TYPES = {
    **dict.fromkeys(_PROFILE_COLUMNS, "double"),
    "airport_name": "string",
    "x_coordinate": "double",
    "y_coordinate": "double",
}

STATE_CONTEXT_SCHEMA = make_schema(
    state_code="string", **_ATTRIBUTE_TYPES, pairings="bigint"
)

FACT_SCHEMA = make_schema(
    year="int",
    month="int",
    origin_country="string",
    state="string",
    state_code="string",
    number_immigrants="bigint",
    **_ATTRIBUTE_TYPES,
)

FACT_ORDER = ("year", "month", "origin_country", "state")
COUNT_KEYS = (*FACT_ORDER, "state_code")


def build_state_context(
    demographics_df: DataFrame, airports_df: DataFrame
) -> DataFrame:
    """Join each state's profile to each of its large airports.

    Profiles and airports are deduplicated on the columns used in the fact table. ``pairings`` is the number of
    original profile-airport pairs that each row represents.
    """
    profile_exprs = [
        f"{source_col} AS {name}" for name, source_col in _PROFILE_COLUMNS.items()
    ]
    profiles_df = summarise(
        demographics_df, ["state_code", *profile_exprs], profiles="count(*)"
    )
    airport_exprs = ["name AS airport_name", "x_coordinate", "y_coordinate"]
    large_airports_df = summarise(
        airports_df.where(IS_LARGE), ["state_code", *airport_exprs], airports="count(*)"
    )
    joined_df = profiles_df.join(large_airports_df, "state_code")
    return joined_df.selectExpr(
        "* EXCEPT (profiles, airports)", "profiles * airports AS pairings"
    )


def build_fact_rows(counts_df: DataFrame, context_df: DataFrame) -> DataFrame:
    """Join ``arrivals`` counts per ``COUNT_KEYS`` to the stored output of ``build_state_context``."""
    joined_df = counts_df.join(broadcast_if_small(context_df), "state_code")
    return joined_df.selectExpr(
        "*", "arrivals * pairings AS number_immigrants"
    ).selectExpr(*FACT_SCHEMA.names)


def fact_table(
    counts_df: DataFrame, demographics_df: DataFrame, airports_df: DataFrame
) -> DataFrame:
    """Build the fact table from ``arrivals`` counts per ``COUNT_KEYS`` and the two small dimensions.

    Arrivals are aggregated before the airport join, so the only shuffle that depends on their volume carries
    partial counts. The counts are range-partitioned by ``FACT_ORDER`` before the join fans them out per airport,
    so sorting the larger, wider result needs no additional shuffle.
    """
    context_df = build_state_context(demographics_df, airports_df)
    rows_per_state_expr = "count(*) DIV greatest(1, approx_count_distinct(state_code))"
    (counts_df, count_metrics), (context_df, context_metrics) = run_concurrently(
        counts_df.sparkSession,
        partial(materialize_and_measure, counts_df, groups="count(*)"),
        partial(materialize_and_measure, context_df, per_state=rows_per_state_expr),
    )
    partitioned_df = repartition_by_range(
        counts_df,
        *FACT_ORDER,
        output_rows=count_metrics["groups"] * context_metrics["per_state"],
    )
    return build_fact_rows(partitioned_df, context_df)
