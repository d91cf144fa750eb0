"""Exact percentiles for low-cardinality values, such as durations in days."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from landfall.functions.ratios import ratio
from landfall.operators.grouping import summarise


def describe_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    percentiles: Iterable[int],
) -> DataFrame:
    """Compute summary statistics from a histogram with one row per group and distinct value.

    Returns ``row_count``, ``value_count`` (excluding nulls), ``mean``, ``maximum`` and one column per percentile,
    such as ``p90``, for each group. Percentiles use the nearest-rank method, without interpolation. The cost per
    group scales with the number of distinct values rather than the underlying row count.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    non_null_count = f"if({value_col} IS NULL, 0, {count_col})"
    cumulative = histogram.selectExpr(
        "*",
        f"sum({non_null_count}) OVER ({partition_clause} ORDER BY {value_col}) AS _so_far",
        f"sum({non_null_count}) OVER ({partition_clause}) AS _in_all",
    )
    return summarise(
        cumulative,
        keys,
        row_count=f"sum({count_col})",
        value_count="max(_in_all)",
        mean=ratio(f"sum({value_col} * {count_col})", "max(_in_all)"),
        maximum=f"max({value_col})",
        **{
            f"p{p:d}": f"min({value_col}) FILTER (WHERE 100 * _so_far >= {p:d} * _in_all)"
            for p in percentiles
        },
    )
