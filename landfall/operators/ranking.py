"""Ranking and top-N operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.operators.grouping import summarise
from landfall.operators.skew import HotKeys
from landfall.storage.scratch import materialize

# Values are binned on a logarithmic scale with this many bins per factor of e.
_BINS_PER_LOG_UNIT = 1000


def top_n(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order, with their ``position``. Each task emits at most ``n`` rows."""
    top_rows = df.orderBy(*map(F.expr, order_by)).limit(n)
    sorted_rows_expr = f"sort_array(collect_list(struct({', '.join(order_by)}, struct({', '.join(df.columns)}) AS _row)))"
    numbered = top_rows.selectExpr(f"{sorted_rows_expr} AS top").selectExpr(
        "posexplode(top._row) AS (place, row)"
    )
    return numbered.selectExpr("place + 1 AS position", "row.*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows per group, with their ``position``. Spark limits each group before the shuffle."""
    position_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS position"
    return df.selectExpr("*", position_expr).where(f"position <= {n:d}")


def with_descending_rank(
    df: DataFrame, key: str, value_col: str, rank_col: str, spread_by: str
) -> DataFrame:
    """Add each row's descending rank within its group, as in SQL ``rank()``. Null values get a null rank.

    A plain window would sort each group in a single task. Instead, values are counted and assigned to ordered bins,
    and the rank is the row count of all higher bins plus the rank within the bin. Skewed values are salted
    using the ``spread_by`` column. ``df`` is scanned twice.
    """
    bin_expr = f"floor(signum({value_col}) * log1p(abs(double({value_col}))) * {_BINS_PER_LOG_UNIT}) AS _bin"
    counts = summarise(
        df.where(f"{value_col} IS NOT NULL"), [key, value_col], _rows="count(*)"
    )
    counts = materialize(counts.selectExpr("*", bin_expr))
    bin_offsets = summarise(counts, [key, "_bin"], _rows="sum(_rows)").selectExpr(
        key,
        "_bin",
        f"sum(_rows) OVER (PARTITION BY {key} ORDER BY _bin DESC) - _rows AS _in_higher_bins",
    )
    offset_in_bin = (
        f"sum(_rows) OVER (PARTITION BY {key}, _bin ORDER BY {value_col} DESC) - _rows"
    )
    ranks = counts.join(bin_offsets, [key, "_bin"]).selectExpr(
        key, value_col, f"1 + _in_higher_bins + {offset_in_bin} AS {rank_col}"
    )
    return HotKeys.find(counts, [key, value_col], "_rows").join(
        df, ranks, [key, value_col], spread_by, "left"
    )


def average_rank_expr(value_col: str, partition_by: str) -> str:
    """Return a window expression for the ascending rank, assigning tied values their average rank."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {value_col})"
    return f"(rank() {window} + count(*) {window}) / 2"
