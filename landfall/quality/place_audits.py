"""Audits of the city, airport and state source data."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.geo import is_usable_position
from landfall.functions.ratios import percent
from landfall.operators.grouping import summarise, with_columns, with_group_totals
from landfall.sources import Source
from landfall.star.airports import AIRPORT_TYPES, get_domestic_airports
from landfall.star.dataset import Dataset
from landfall.star.demographics import aggregate_by_state_and_race, clean_median_age

# Row-level airport checks: problem name -> (predicate, raw column to report).
_AIRPORT_PROBLEMS = {
    "bad_elevation": ("elevation_ft != '' AND elevation IS NULL", "elevation_ft"),
    "bad_coordinates": ("NOT well_formed_position", "coordinates"),
    "impossible_position": (
        f"well_formed_position AND NOT {is_usable_position('longitude', 'latitude')}",
        "coordinates",
    ),
    "unknown_state": ("NOT state_code_listed", "iso_region"),
}


def audit_city_demographics(spark: SparkSession, data: str | Source) -> DataFrame:
    """Flag inconsistent or incomplete demographics for each city. Cities without problems are included."""
    demographics = clean_median_age(Dataset(spark, data).source.demographics())
    row_checks = {
        "sexes_mismatch": "CAST(male_population AS decimal(19)) + female_population != total_population",
        "part_exceeds_total": "greatest(race_count, number_of_veterans, foreign_born) > total_population",
        "has_nulls": " OR ".join(f"{name} IS NULL" for name in demographics.columns),
    }
    return summarise(
        demographics,
        ["city", "state_code"],
        row_count="count(*)",
        races="count(DISTINCT race)",
        repeated_race="count(race) > count(DISTINCT race)",
        totals_differ="(min(total_population) < max(total_population)) IS TRUE",
        **{
            flag: f"bool_or(({predicate}) IS TRUE)"
            for flag, predicate in row_checks.items()
        },
    )


def audit_state_profiles(spark: SparkSession, data: str | Source) -> DataFrame:
    """Compare each state profile's population with the sum over its deduplicated cities.

    The profile uses the largest per-race population total. This undercounts if no race is reported by every city,
    and overcounts if rows are duplicated; the race shares are then biased in the opposite direction.
    """
    dataset = Dataset(spark, data)
    race_totals = aggregate_by_state_and_race(
        dataset.source.demographics(), dataset.lookups
    )
    profile_totals = summarise(
        race_totals, ["state_code"], profile_population="bigint(max(total_population))"
    )
    city_totals = summarise(
        dataset.cities(),
        ["state_code"],
        cities="count(*)",
        city_population="sum(population)",
    )
    comparison = dataset.lookups.keep_listed(
        city_totals.join(profile_totals, "state_code"), "state_code"
    )
    return with_columns(
        comparison,
        error_pct=percent("profile_population - city_population", "city_population"),
    )


def audit_airport_records(spark: SparkSession, data: str | Source) -> DataFrame:
    """List domestic airports with a bad elevation, position or state or a duplicate local code, one row per problem."""
    dataset = Dataset(spark, data)
    airports = get_domestic_airports(dataset.source.airports())

    stack_args = ", ".join(
        f"'{name}', {predicate}, {column}"
        for name, (predicate, column) in _AIRPORT_PROBLEMS.items()
    )
    flagged = dataset.lookups.mark_listed(airports, "state_code").selectExpr(
        "ident",
        f"stack({len(_AIRPORT_PROBLEMS)}, {stack_args}) AS (problem, applies, raw_value)",
    )
    code_counts = with_group_totals(
        airports.selectExpr("ident", "city_code"),
        "city_code",
        "ident",
        holders=("sum", "1"),
    )
    duplicates = code_counts.where("holders > 1").selectExpr(
        "ident", "'shared_code' AS problem", "city_code AS raw_value"
    )
    return flagged.where("applies").drop("applies").unionByName(duplicates)


def audit_state_coverage(spark: SparkSession, data: str | Source) -> DataFrame:
    """Compare state code coverage across the lookup, demographics and airports, with each source's names and counts."""
    dataset = Dataset(spark, data)
    distinct_cities = (
        dataset.source.demographics()
        .selectExpr("state_code", "state", "city")
        .distinct()
    )
    demographics = summarise(
        distinct_cities,
        ["state_code"],
        names="sort_array(collect_set(state))",
        cities="count(DISTINCT city)",
    )
    airport_count_exprs = {
        f"{airport_type}s": f"count_if(type = '{airport_type}')"
        for airport_type in AIRPORT_TYPES
    }
    coverage = (
        dataset.lookups.states.join(demographics, "state_code", "full")
        .join(
            summarise(
                dataset.airports_dimension(), ["state_code"], **airport_count_exprs
            ),
            "state_code",
            "full",
        )
        .where("state_code IS NOT NULL")
        .join(
            summarise(dataset.all_arrivals(), ["state_code"], raw_arrivals="count(*)"),
            "state_code",
            "left",
        )
    )
    return coverage.selectExpr(
        "state_code",
        "state AS lookup_name",
        "coalesce(names, array()) AS demographics_names",
        "exists(names, name -> name != state) IS TRUE AS name_conflict",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("cities", *airport_count_exprs, "raw_arrivals")
        ),
    )
