"""Helpers for aggregating and joining aggregates back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of tasks that a single group can be distributed across.
SALT_BUCKETS = 4096


def summarise(df: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. Both are given as SQL expressions."""
    agg_columns = [F.expr(f"{expr} AS `{name}`") for name, expr in agg_exprs.items()]
    return df.groupBy(*map(F.expr, keys)).agg(*agg_columns)


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, given as SQL expressions."""
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def with_grand_totals(groups: DataFrame, /, **totals: str) -> DataFrame:
    """Add grand totals to every row of an aggregated DataFrame.

    The totals run as scalar subqueries that reuse the existing shuffle, so the input is scanned once and is not
    repartitioned. Filter the result on totals only: a filter on keys would change that shuffle and prevent reuse.
    """
    return groups.withColumns(
        {name: groups.selectExpr(expr).scalar() for name, expr in totals.items()}
    )


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, /, **totals: tuple[str, str]
) -> DataFrame:
    """Add group totals to each row, like a window aggregate but without shuffling a whole group to one task.

    Each total is ``(function, expression)``, where the function is ``sum``, ``min`` or ``max``. Groups are salted
    on ``salt_by``, a column that varies within them. Partial totals are merged across the non-empty salt buckets and
    joined back on key and salt, so small groups are not replicated. ``df`` is read twice; null keys are dropped.
    """
    salted_df = df.selectExpr(
        "*", f"pmod(xxhash64({salt_by}), {SALT_BUCKETS}) AS _salt"
    )
    partial_df = summarise(
        salted_df,
        [key, "_salt"],
        **{name: f"{fn}({expr})" for name, (fn, expr) in totals.items()},
    )
    total_exprs = [
        f"{fn}({name}) OVER (PARTITION BY {key}) AS {name}"
        for name, (fn, _) in totals.items()
    ]
    return salted_df.join(
        partial_df.selectExpr(key, "_salt", *total_exprs), [key, "_salt"]
    ).drop("_salt")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with ``updates_df`` upserted on ``keys``. Key matching is null-safe."""
    value_columns = ", ".join(name for name in target_df.columns if name not in keys)
    combined_df = target_df.selectExpr("*", "0 AS _age").unionByName(
        updates_df.selectExpr("*", "-1 AS _age")
    )
    return summarise(
        combined_df, keys, newest=f"min_by(struct({value_columns}), _age)"
    ).selectExpr(*keys, "newest.*")
