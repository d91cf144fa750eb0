"""Reports that break down and compare arrivals by origin country."""

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.ratios import percent, ratio
from landfall.operators.grouping import summarise, with_columns
from landfall.operators.similarity import find_nearest_neighbours
from landfall.sources import Source
from landfall.star.arrivals import count_arrivals
from landfall.star.dataset import Dataset
from landfall.star.demographics import RACE_COLUMNS, average_state_profiles


def top_origins_per_state(
    spark: SparkSession, data: str | Source, ranks: int = 5
) -> DataFrame:
    """Rank each state's top origin countries. Ties share a rank; unmatched origins only count towards totals."""
    counts = count_arrivals(
        Dataset(spark, data).arrivals_with_origin(), "state_code", "origin_country"
    )
    ranked = counts.selectExpr(
        "state_code",
        "origin_country",
        "rank() OVER (PARTITION BY state_code ORDER BY origin_country IS NULL, arrivals DESC) AS origin_rank",
        "arrivals",
        f"{percent('arrivals', 'sum(arrivals) OVER (PARTITION BY state_code)')} AS percentage",
    )
    return ranked.where(f"origin_country IS NOT NULL AND origin_rank <= {ranks:d}")


def origin_monthly_growth(spark: SparkSession, data: str | Source) -> DataFrame:
    """Compute each origin's month-over-month growth, year-to-date total and monthly rank for all twelve months."""
    dated_arrivals = (
        Dataset(spark, data)
        .arrivals_with_origin()
        .where("year IS NOT NULL AND month BETWEEN 1 AND 12")
    )
    origin_years = summarise(
        count_arrivals(dated_arrivals, "origin_country", "year", "month"),
        ["origin_country", "year"],
        by_month="map_from_entries(collect_list(struct(month, arrivals)))",
    )
    monthly_counts = origin_years.selectExpr(
        "*", "explode(sequence(1, 12)) AS month"
    ).selectExpr(
        "origin_country", "year", "month", "coalesce(by_month[month], 0) AS arrivals"
    )
    prev_month_arrivals = """
        sum(arrivals) OVER (
            PARTITION BY origin_country ORDER BY 12L * year + month RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    return with_columns(
        monthly_counts,
        growth_pct=percent(f"arrivals - {prev_month_arrivals}", prev_month_arrivals),
        year_to_date="sum(arrivals) OVER (PARTITION BY origin_country, year ORDER BY month)",
        month_rank="rank() OVER (PARTITION BY year, month ORDER BY arrivals DESC)",
    )


def citizenship_vs_residence(spark: SparkSession, data: str | Source) -> DataFrame:
    """Per country of residence, count arrivals with a different citizenship and find the most common one."""
    dataset = Dataset(spark, data)
    is_foreign = "citizenship_code != origin_code"
    origins = summarise(
        count_arrivals(dataset.usable_arrivals(), "origin_code", "citizenship_code"),
        ["origin_code"],
        arrivals="sum(arrivals)",
        with_citizenship="sum(if(citizenship_code IS NULL, 0, arrivals))",
        other_citizens=f"sum(if({is_foreign}, arrivals, 0))",
        top_other_code=f"min_by(citizenship_code, struct(-arrivals, citizenship_code)) FILTER (WHERE {is_foreign})",
    )
    labelled = dataset.lookups.with_country(origins)
    labelled = dataset.lookups.with_country(
        labelled, "top_other_code", "top_other_country"
    )
    return labelled.selectExpr(
        "origin_code",
        "origin_country",
        "arrivals",
        "with_citizenship",
        "other_citizens",
        f"{percent('other_citizens', 'with_citizenship')} AS other_pct",
        "top_other_code",
        "top_other_country",
    )


def origin_destination_profile(spark: SparkSession, data: str | Source) -> DataFrame:
    """Average the destination states' demographic profiles per origin, weighted by arrivals."""
    dataset = Dataset(spark, data)
    counts = count_arrivals(
        dataset.arrivals_with_origin(), "origin_country", "state_code"
    )
    profiles = average_state_profiles(dataset.demographics_dimension()).selectExpr(
        "*", "true AS has_profile"
    )
    total_weight = "sum(if(has_profile, arrivals, 0))"
    measures = (
        "median_age",
        "percentage_foreign_born",
        "percentage_veterans",
        *RACE_COLUMNS,
    )
    return summarise(
        counts.join(profiles, "state_code", "left"),
        ["origin_country"],
        arrivals="sum(arrivals)",
        profiled=total_weight,
        **{name: ratio(f"sum(arrivals * {name})", total_weight) for name in measures},
    )


def origin_state_affinity(spark: SparkSession, data: str | Source) -> DataFrame:
    """Compute lift per origin-state pair: observed arrivals over those expected from the marginal totals.

    Pairs with no arrivals are included. Both the collected list of states and each origin's map of counts are
    bounded by the size of the state lookup.
    """
    counts = count_arrivals(
        Dataset(spark, data).arrivals_with_origin(), "origin_country", "state_code"
    )
    states = summarise(counts, ["state_code"], state_total="sum(arrivals)")
    origins = summarise(
        counts,
        ["origin_country"],
        origin_total="sum(arrivals)",
        by_state="map_from_entries(collect_list(struct(state_code, arrivals)))",
    )
    marginals = states.selectExpr(
        "struct(collect_list(struct(*)) AS states, sum(state_total) AS total)"
    ).scalar()
    pairs = origins.withColumn("margin", marginals).selectExpr(
        "*", "inline(margin.states)"
    )
    pairs = with_columns(
        pairs,
        arrivals="coalesce(by_state[state_code], 0)",
        expected="double(origin_total) * state_total / margin.total",
    )
    return pairs.selectExpr(
        "origin_country",
        "state_code",
        "arrivals",
        "expected",
        "arrivals / expected AS lift",
        f"{percent('arrivals', 'origin_total')} AS origin_share_pct",
    )


def similar_origins(
    spark: SparkSession, data: str | Source, neighbours: int = 5
) -> DataFrame:
    """Find, for each origin code, the origins whose travellers take the most similar routes from port to state."""
    route_cols = ["port_code", "state_code"]
    counts = summarise(
        Dataset(spark, data).usable_arrivals(),
        ["bigint(origin_code) AS id", *route_cols],
        weight="count(*)",
    )
    return find_nearest_neighbours(counts, route_cols, neighbours).selectExpr(
        "int(id) AS origin_code",
        "position",
        "int(other_id) AS other_code",
        "similarity",
        "shared AS shared_routes",
    )
