"""Reports on destination states and their cities."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.ratios import positive_or_null, percent, ratio
from landfall.operators.grouping import summarise, with_columns
from landfall.operators.ranking import average_rank_expr, with_descending_rank
from landfall.period import FILE_YEAR
from landfall.sources import Source
from landfall.star.airports import count_large_airports_per_state
from landfall.star.arrivals import count_arrivals
from landfall.star.dataset import Dataset
from landfall.star.demographics import (
    PROFILE_MEASURES,
    RACE_COLUMNS,
    average_state_profiles,
)


def state_month_pivot(spark: SparkSession, data: str | Source) -> DataFrame:
    """Pivot arrivals per year and state into monthly columns, with the total and the earliest peak month."""
    dataset = Dataset(spark, data)
    month_aggs = {
        f"m{month:02d}": f"sum(if(month = {month}, arrivals, 0))"
        for month in range(1, 13)
    }
    pivoted = summarise(
        count_arrivals(dataset.usable_arrivals(), "year", "state_code", "month"),
        ["year", "state_code"],
        **month_aggs,
        other_month="sum(if(month >= 1 AND month <= 12, 0, arrivals))",
        total="sum(arrivals)",
    )
    month_cols = ", ".join(month_aggs)
    return dataset.lookups.with_state_name(pivoted).selectExpr(
        "year",
        "state_code",
        "state",
        *month_aggs,
        "other_month",
        "total",
        f"int(array_position(array({month_cols}), {positive_or_null(f'greatest({month_cols})')})) AS peak_month",
    )


def late_row_restatements(
    spark: SparkSession, data: str | Source, file_year: int = FILE_YEAR
) -> DataFrame:
    """Measure how much late-arriving rows increased each state's initially published monthly count."""
    dated_arrivals = (
        Dataset(spark, data)
        .usable_arrivals()
        .where("year IS NOT NULL AND month BETWEEN 1 AND 12")
    )
    restated = summarise(
        with_columns(
            dated_arrivals, delay=f"12 * ({file_year:d}L - year) + file_month - month"
        ),
        ["year", "month", "state_code"],
        first_count="count_if(delay <= 0)",
        late_count="count_if(delay > 0)",
        final_count="count(*)",
        max_delay="greatest(max(delay), 0)",
    )
    return with_columns(restated, increase_pct=percent("late_count", "first_count"))


def arrivals_per_capita(spark: SparkSession, data: str | Source) -> DataFrame:
    """Compute arrivals per thousand city residents and per large airport for every state in the lookup."""
    dataset = Dataset(spark, data)
    states = (
        dataset.lookups.state_codes.join(
            count_arrivals(dataset.usable_arrivals(), "state_code"),
            "state_code",
            "left",
        )
        .join(
            summarise(dataset.cities(), ["state_code"], population="sum(population)"),
            "state_code",
            "left",
        )
        .join(
            count_large_airports_per_state(dataset.airports_dimension()),
            "state_code",
            "left",
        )
        .fillna(0, ["arrivals", "large_airports"])
    )
    return states.selectExpr(
        "state_code",
        "arrivals",
        "population",
        f"{ratio('arrivals', positive_or_null('population'), scale=1000)} AS per_thousand",
        "large_airports",
        f"{ratio('arrivals', 'large_airports')} AS per_large_airport",
    )


def demographic_correlations(spark: SparkSession, data: str | Source) -> DataFrame:
    """Compute the Pearson and Spearman correlations between each state demographic measure and arrivals."""
    dataset = Dataset(spark, data)
    states = (
        average_state_profiles(dataset.demographics_dimension())
        .join(dataset.lookups.state_codes, "state_code")
        .join(
            count_arrivals(dataset.usable_arrivals(), "state_code"),
            "state_code",
            "left",
        )
    )
    # Round so that values differing only due to floating-point summation order get the same rank.
    stack_args = ", ".join(f"'{name}', round({name}, 9)" for name in PROFILE_MEASURES)
    observations = states.selectExpr(
        f"stack({len(PROFILE_MEASURES)}, {stack_args}) AS (measure, value)",
        "coalesce(arrivals, 0) AS arrivals",
    )
    ranked = with_columns(
        observations,
        value_rank=average_rank_expr("value", "measure"),
        arrivals_rank=average_rank_expr("arrivals", "measure"),
    )
    all_measures = spark.sql(
        "SELECT explode(split(:names, ',')) AS measure",
        {"names": ",".join(PROFILE_MEASURES)},
    )

    def correlation_expr(x: str, y: str) -> str:
        both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
        return f"CASE WHEN {both_vary} THEN {ratio(f'covar_pop({x}, {y})', f'stddev_pop({x}) * stddev_pop({y})')} END"

    return summarise(
        ranked.unionByName(all_measures, allowMissingColumns=True),
        ["measure"],
        states="count(value)",
        pearson=correlation_expr("value", "arrivals"),
        spearman=correlation_expr("value_rank", "arrivals_rank"),
    )


def city_race_profile(spark: SparkSession, data: str | Source) -> DataFrame:
    """Compute each city's race percentages, which may sum to more than 100, and its population rank in its state."""
    cities = Dataset(spark, data).cities()
    ranked = with_descending_rank(
        cities, "state_code", "population", "size_rank", spread_by="city"
    )
    share_exprs = [
        f"{percent(race, positive_or_null('population'))} AS {race}"
        for race in RACE_COLUMNS
    ]
    return ranked.selectExpr(
        "city", "state_code", "population", *share_exprs, "int(size_rank) AS size_rank"
    )
