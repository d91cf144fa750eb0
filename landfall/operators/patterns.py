"""Frequent pattern mining over column values."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from landfall.operators.grouping import summarise
from landfall.operators.joins import broadcast_if_small, join_null_safe
from landfall.storage.scratch import materialize, materialize_and_measure


def find_frequent_patterns(
    df: DataFrame,
    base_cols: Sequence[str],
    extra_cols: Sequence[str],
    min_support: Fraction,
) -> DataFrame:
    """Find every combination of one or more column values that occurs in at least ``min_support`` of the rows.

    Returns the pattern columns (null if not part of the pattern), the pattern's ``support`` and the ``total``
    row count. Null is never part of a pattern.

    Rows are first aggregated to counts per distinct combination. Patterns over the high-cardinality ``base_cols``
    are mined next. Few are frequent, and only those are extended with ``extra_cols``, since a pattern cannot be
    more frequent than any of its subsets (the Apriori property).
    """
    columns = [*base_cols, *extra_cols]
    counts_df, metrics = materialize_and_measure(
        summarise(df, columns, support="count(*)"), total="sum(support)"
    )
    row_count = metrics["total"] or 0
    is_frequent = f"support >= {math.ceil(row_count * min_support)}"

    def sum_support(partial_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return summarise(partial_df, keys, support="sum(support)")

    base_df = materialize(
        sum_support(
            _explode_subsets(sum_support(counts_df, base_cols), base_cols), base_cols
        ).where(is_frequent)
    )
    pruned_df = join_null_safe(
        _explode_subsets(counts_df, base_cols),
        broadcast_if_small(base_df.drop("support")),
        base_cols,
        "left_semi",
    )
    patterns_df = sum_support(
        _explode_subsets(sum_support(pruned_df, columns), extra_cols), columns
    ).where(is_frequent)
    is_non_empty = " OR ".join(f"{column} IS NOT NULL" for column in columns)
    return patterns_df.where(is_non_empty).selectExpr("*", f"{row_count}L AS total")


def _explode_subsets(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each row into one row per subset of its non-null ``columns``, setting the excluded columns to null."""
    for column in columns:
        variants_expr = f"if({column} IS NULL, array({column}), array({column}, NULL))"
        df = df.selectExpr(
            f"* EXCEPT ({column})", f"explode({variants_expr}) AS {column}"
        )
    return df
