"""Gap filling for daily time series."""

from datetime import date

from pyspark.sql import DataFrame

from landfall.functions.parsing import date_literal


def fill_days(
    counts_df: DataFrame, keys_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per ``keys_df`` row and ``day`` in the date range, filling missing counts with zero.

    ``counts_df`` contains the columns of ``keys_df``, ``day`` and any number of count columns.
    """
    join_keys = [*keys_df.columns, "day"]
    spine_df = keys_df.selectExpr(
        "*",
        f"explode(sequence({date_literal(first_day)}, {date_literal(last_day)})) AS day",
    )
    fill_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for name in counts_df.columns
        if name not in join_keys
    ]
    return spine_df.join(counts_df, join_keys, "left").selectExpr(
        *join_keys, *fill_exprs
    )
