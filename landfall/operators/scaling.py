"""Feature scaling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.functions.codes import literal
from landfall.operators.grouping import with_columns
from landfall.storage.scratch import materialize_and_measure


def standardize(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Scale each feature to mean 0 and population standard deviation 1. Constant features become 0.

    The input is materialized, so the result is cheap to read repeatedly.
    """
    stats_template = "struct(avg({0}) AS mean, stddev_pop({0}) AS deviation, min({0}) < max({0}) AS varies)"
    df, feature_stats = materialize_and_measure(
        df, **{name: stats_template.format(name) for name in feature_cols}
    )
    return with_columns(
        df,
        **{
            name: (
                f"({name} - {literal(stats.mean)}) / {literal(stats.deviation)}"
                if stats.varies and stats.deviation
                else "0D"
            )
            for name, stats in feature_stats.items()
        },
    )
