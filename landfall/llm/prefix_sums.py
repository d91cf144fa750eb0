"""Prefix sums over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.operators.grouping import summarise
from landfall.storage.scratch import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_expr: str,
    output_col: str,
    order_by: Sequence[str],
    within: str = "0",
) -> DataFrame:
    """Add the sum of ``value_expr`` over preceding rows in the same ``within`` group. Nulls form their own group.

    Rows are range-partitioned and materialized, so a large group spans many tasks. Each row's result is its group's
    total in earlier partitions plus its prefix sum within its own partition. The order of ties is unspecified.
    """
    keyed = df.selectExpr("*", f"named_struct('key', {within}) AS _group")
    partitioned = materialize(
        keyed.repartitionByRange("_group", *order_by).selectExpr(
            "*", "spark_partition_id() _range"
        )
    )
    partition_offsets = summarise(
        partitioned, ["_group", "_range"], _total=f"sum({value_expr})"
    ).selectExpr(
        "_group",
        "_range",
        "sum(_total) OVER (PARTITION BY _group ORDER BY _range) - _total AS _base",
    )
    window_spec = f"PARTITION BY _group, _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING"
    prefix_sum_expr = (
        f"_base + sum({value_expr}) OVER ({window_spec}) - {value_expr} AS {output_col}"
    )
    return partitioned.join(partition_offsets, ["_group", "_range"]).selectExpr(
        *df.columns, prefix_sum_expr
    )
