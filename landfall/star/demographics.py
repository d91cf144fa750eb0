"""The demographics dimension (state-level profiles) and city-level statistics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from landfall.functions.codes import RACES, SHORT_RACE_NAMES, decode, literal
from landfall.functions.parsing import finite_or_null
from landfall.functions.ratios import percent
from landfall.operators.grouping import summarise, with_columns
from landfall.sources.lookups import Lookups
from landfall.sources.schemas import make_schema

# Maps each percentage column of the profile to the count column it is computed from.
SHARE_SOURCE_COLUMNS = {
    "percentage_male": "male_population",
    "percentage_female": "female_population",
    "percentage_veterans": "number_of_veterans",
    "percentage_foreign_born": "foreign_born",
}
RACE_COLUMNS = tuple(race.lower() for race in RACES)
PROFILE_MEASURES = ("median_age", *SHARE_SOURCE_COLUMNS, *RACE_COLUMNS)

DEMOGRAPHICS_DIMENSION_SCHEMA = make_schema(
    state="string", state_code="string", **dict.fromkeys(PROFILE_MEASURES, "double")
)

_POPULATION_COLUMNS = ("total_population", *SHARE_SOURCE_COLUMNS.values())


def clean_median_age(raw_df: DataFrame) -> DataFrame:
    """Replace non-finite ``median_age`` values with null."""
    return with_columns(raw_df, median_age=finite_or_null("median_age"))


def aggregate_by_state_and_race(
    raw_df: DataFrame,
    lookups: Lookups,
    race_names: Mapping[str, str] = SHORT_RACE_NAMES,
) -> DataFrame:
    """Sum populations and average city median ages per state and race, renaming races with ``race_names``.

    City-level measures are repeated for each race a city reports, so the race reported by the most cities best
    approximates the state's true totals. For states in the lookup, every measure except ``race_count`` is therefore
    replaced by its maximum across the state's races. Unknown state codes keep their per-race values.
    """
    valid_df = clean_median_age(raw_df).where(
        "state != '' AND state_code != '' AND race != ''"
    )
    totals_df = summarise(
        valid_df,
        [
            "state",
            "state_code",
            f"{decode('race', race_names, otherwise='race')} AS race",
        ],
        median_age="avg(median_age)",
        **{
            name: f"coalesce(sum(CAST({name} AS decimal(19))), 0)"
            for name in (*_POPULATION_COLUMNS, "race_count")
        },
    )
    state_max_exprs = [
        f"if(state_code_listed, max({name}) OVER (PARTITION BY state_code), {name}) AS {name}"
        for name in ("median_age", *_POPULATION_COLUMNS)
    ]
    return lookups.mark_listed(totals_df, "state_code").selectExpr(
        "state", "state_code", "race", *state_max_exprs, "race_count"
    )


def demographics_dimension(
    raw_df: DataFrame,
    lookups: Lookups,
    race_names: Mapping[str, str] = SHORT_RACE_NAMES,
) -> DataFrame:
    """Return the median age and population shares per state, pivoted to one column per race.

    Race categories overlap, so their shares may sum to more than 100. A state code has multiple rows if its name
    has multiple spellings, or if it is missing from the lookup and its totals differ between races.
    """
    totals_df = aggregate_by_state_and_race(raw_df, lookups, race_names).where(
        "median_age IS NOT NULL AND total_population != 0"
    )
    share_exprs = [
        f"{percent(count_col, 'total_population')} AS {name}"
        for name, count_col in SHARE_SOURCE_COLUMNS.items()
    ]
    race_share_expr = percent("race_count", "total_population")
    profiles_df = summarise(
        totals_df,
        ["state", "state_code", "round(median_age, 9) AS comparable_age", *share_exprs],
        median_age="max(median_age)",
        **{
            race.lower(): f"coalesce(max({race_share_expr}) FILTER (WHERE race = '{race}'), 0)"
            for race in RACES
        },
    )
    return profiles_df.selectExpr(*DEMOGRAPHICS_DIMENSION_SCHEMA.names)


def average_state_profiles(demographics_df: DataFrame) -> DataFrame:
    """Average the dimension to one row per state code, so that joins with arrivals do not fan out."""
    return summarise(
        demographics_df,
        ["state_code"],
        **{name: f"avg({name})" for name in PROFILE_MEASURES},
    )


def cities(raw_df: DataFrame) -> DataFrame:
    """Return one row per city and state code, taking the maximum of each measure so duplicates have no effect.

    The race columns hold resident counts, or 0 if the city does not report that race.
    """
    long_names = {short: long for long, short in SHORT_RACE_NAMES.items()}
    race_count_exprs = {
        race.lower(): f"coalesce(max(race_count) FILTER (WHERE race = {literal(long_names.get(race, race))}), 0)"
        for race in RACES
    }
    return summarise(
        clean_median_age(raw_df).where("city IS NOT NULL AND state_code IS NOT NULL"),
        ["city", "state_code"],
        population="max(total_population)",
        median_age="max(median_age)",
        veterans="max(number_of_veterans)",
        foreign_born="max(foreign_born)",
        **race_count_exprs,
    )
