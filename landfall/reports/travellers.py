"""Traveller reports: gender, age, visa and frequent attribute combinations."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.codes import VISA_CATEGORIES, age_band, decode
from landfall.functions.ratios import percent, ratio
from landfall.operators.grouping import summarise, with_grand_totals
from landfall.operators.partitioning import repartition_by_hash
from landfall.operators.patterns import find_frequent_patterns
from landfall.sources import Source
from landfall.star.arrivals import count_arrivals
from landfall.star.dataset import Dataset


def gender_distribution(spark: SparkSession, data: str | Source) -> DataFrame:
    """Count arrivals per gender, with percentages of all arrivals and of those with a non-null gender."""
    counts = with_grand_totals(
        count_arrivals(Dataset(spark, data).usable_arrivals(), "gender"),
        total="sum(arrivals)",
        reported="sum(if(gender IS NULL, 0, arrivals))",
    )
    return counts.selectExpr(
        "gender",
        "arrivals",
        f"{percent('arrivals', 'total')} AS percentage",
        f"if(gender IS NULL, NULL, {percent('arrivals', 'reported')}) AS percentage_of_reported",
    )


def visa_distribution(spark: SparkSession, data: str | Source) -> DataFrame:
    """Count arrivals per visa category and class of admission, with class and category percentages of the total."""
    category_expr = f"{decode('visa_code', VISA_CATEGORIES)} AS visa_category"
    counts = count_arrivals(
        Dataset(spark, data).usable_arrivals(), category_expr, "visatype"
    )
    return with_grand_totals(counts, total="sum(arrivals)").selectExpr(
        *counts.columns,
        f"{percent('arrivals', 'total')} AS percentage",
        f"{percent('sum(arrivals) OVER (PARTITION BY visa_category)', 'total')} AS category_percentage",
    )


def average_age(spark: SparkSession, data: str | Source) -> DataFrame:
    """Compute the mean of valid ages per origin country, plus a grand total row flagged with ``is_total``."""
    origins = summarise(
        Dataset(spark, data).arrivals_with_origin(),
        ["origin_country"],
        arrivals="count(*)",
        with_age="count(age)",
        years="sum(age)",
    )
    total = origins.selectExpr(
        "true",
        "NULL",
        "coalesce(sum(arrivals), 0)",
        "coalesce(sum(with_age), 0)",
        "sum(years)",
    )
    combined = origins.selectExpr("false AS is_total", "*").union(total)
    return combined.selectExpr(
        "* EXCEPT (years)", f"{ratio('years', 'with_age')} AS average_age"
    )


def age_gender_pyramid(spark: SparkSession, data: str | Source) -> DataFrame:
    """Break each destination state's arrivals down by ten-year age band and gender."""
    bands = summarise(
        Dataset(spark, data).usable_arrivals(),
        ["state_code", f"{age_band('age')} AS age_band"],
        male="count_if(gender = 'M')",
        female="count_if(gender = 'F')",
        arrivals="count(*)",
    )
    return bands.selectExpr(
        "* EXCEPT (arrivals)",
        "arrivals - male - female AS other",
        f"{percent('arrivals', 'sum(arrivals) OVER (PARTITION BY state_code)')} AS percentage",
    )


def arrivals_cube(spark: SparkSession, data: str | Source) -> DataFrame:
    """Count arrivals and distinct origins for every grouping set of month, state, visa category and travel mode.

    ``level`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1, in that order). The cube runs on
    pre-aggregated counts to avoid expanding every arrival record into sixteen rows.
    """
    dimensions = ["month", "state_code", "visa_code", "mode_code"]
    counts = count_arrivals(
        Dataset(spark, data).usable_arrivals(), "origin_code", *dimensions
    )
    per_origin = spark.sql(
        """
        SELECT int(grouping_id()) AS level, month, state_code, visa_code, mode_code, sum(arrivals) AS arrivals
        FROM {counts}
        GROUP BY origin_code, CUBE(month, state_code, visa_code, mode_code)
        """,
        counts=repartition_by_hash(counts, "origin_code"),
    )
    return summarise(
        per_origin, ["level", *dimensions], arrivals="sum(arrivals)", origins="count(*)"
    )


def frequent_travel_patterns(
    spark: SparkSession, data: str | Source, min_support: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find every combination of origin, port, state, visa class, mode and gender that meets ``min_support``."""
    route_cols = ["origin_code", "port_code", "state_code"]
    attribute_cols = ["visatype", "mode_code", "gender"]
    patterns = find_frequent_patterns(
        Dataset(spark, data).usable_arrivals(), route_cols, attribute_cols, min_support
    )
    return patterns.selectExpr(
        *route_cols,
        *attribute_cols,
        " + ".join(f"int({field} IS NOT NULL)" for field in route_cols + attribute_cols)
        + " AS fields",
        "support AS arrivals",
        f"{percent('support', 'total')} AS support_pct",
    )
