"""Column-level data profiling."""

from functools import reduce

from pyspark.sql import DataFrame

from landfall.functions.codes import value_at_index
from landfall.functions.parsing import finite_or_null
from landfall.operators.grouping import summarise

# Maps numeric types to the type they are profiled as. All other types are profiled as strings.
_NUMERIC_TYPE_MAP = dict.fromkeys(("float", "double"), "double") | dict.fromkeys(
    ("smallint", "int", "bigint"), "bigint"
)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column. NaN and infinite values count as null.

    Columns of the same type are unpivoted and their values counted, so each column is read once and map-side
    aggregation reduces a skewed value to one row per task before the shuffle.
    """
    by_type = {"double": [], "bigint": [], "string": []}
    for name, sql_type in df.dtypes:
        by_type[_NUMERIC_TYPE_MAP.get(sql_type, "string")].append(name)
    return reduce(
        DataFrame.union,
        (
            _profile_columns_of_type(df, cols, dtype)
            for dtype, cols in by_type.items()
            if cols
        ),
    )


def _profile_columns_of_type(
    df: DataFrame, columns: list[str], dtype: str
) -> DataFrame:
    value_exprs = (
        finite_or_null(name) if dtype == "double" else f"CAST({name} AS {dtype})"
        for name in columns
    )
    stack_args = ", ".join(f"{index}, {expr}" for index, expr in enumerate(value_exprs))
    counts_df = summarise(
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (place, value)"),
        ["place", "value"],
        n="count(*)",
    )
    # Add a zero-count null per column so that every column appears in the result even if the input is empty.
    placeholder_df = df.sparkSession.range(0, len(columns), numPartitions=1)
    counts_df = counts_df.union(
        placeholder_df.selectExpr("int(id)", f"CAST(NULL AS {dtype})", "0L")
    )

    is_string = dtype == "string"
    return summarise(
        counts_df,
        ["place"],
        row_count="sum(n)",
        null_count="sum(if(value IS NULL, n, 0))",
        distinct_count="count(value)",
        top_count="max(if(value IS NULL, 0, n))",
        min_value="double(NULL)" if is_string else "double(min(value))",
        max_value="double(NULL)" if is_string else "double(max(value))",
        blank_count="sum(if(trim(value) = '', n, 0))" if is_string else "bigint(NULL)",
        max_length="max(length(value))" if is_string else "int(NULL)",
    ).selectExpr(
        f"{value_at_index('place', columns)} AS column_name", "* EXCEPT (place)"
    )
