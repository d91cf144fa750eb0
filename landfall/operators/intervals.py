"""Grouping of date ranges into continuous periods (gaps and islands)."""

from pyspark.sql import DataFrame


def with_period_start(
    df: DataFrame, key: str, start_col: str, end_col: str, max_gap_days: int = 0
) -> DataFrame:
    """Add ``period_start``, the first day of the continuous period containing each date range.

    A range extends its key's current period if it starts at most ``max_gap_days`` after an earlier range ends.
    Pre-aggregate hot keys to one row per start date, which bounds each window partition by the number of days.
    """
    window = f"PARTITION BY {key} ORDER BY {start_col}"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    max_end_df = df.selectExpr(
        "*", f"max({end_col}) OVER ({preceding_window}) AS _reached"
    )
    new_period_start = (
        f"if(datediff({start_col}, _reached) <= {max_gap_days:d}, NULL, {start_col})"
    )
    return max_end_df.selectExpr(
        "* EXCEPT (_reached)",
        f"max({new_period_start}) OVER ({window}) AS period_start",
    )
