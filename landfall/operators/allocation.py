"""Estimation of a two-way contingency table from records with one of the two keys missing."""

from itertools import batched

from pyspark.sql import DataFrame

from landfall.operators.grouping import with_columns
from landfall.storage.scratch import materialize, materialize_and_measure, release

# Materialize the estimates and check for convergence after this many iterations.
_ITERATIONS_PER_CHECK = 8


def allocate_partial_counts(
    counts_df: DataFrame,
    row_key: str,
    col_key: str,
    tolerance: float = 1e-10,
    max_iterations: int = 1000,
) -> DataFrame:
    """Return both keys, ``observed`` and ``estimated`` for each fully keyed cell, using expectation maximisation.

    ``counts_df`` contains the two keys (null if unknown) and ``observed``. Counts with only one key are iteratively
    allocated across that key's cells in proportion to the current estimates, until the maximum relative change in
    an iteration is at most ``tolerance``. Counts with no matching cell are ignored.

    Each window partition holds one cell per value of the other key, regardless of the underlying record count.
    """
    checkpoint_df = counts_df = materialize(counts_df)
    df = counts_df.where(f"{row_key} IS NOT NULL AND {col_key} IS NOT NULL").selectExpr(
        "*", "double(observed) AS estimated"
    )
    for key, missing_key in ((row_key, col_key), (col_key, row_key)):
        partial_df = counts_df.where(f"{missing_key} IS NULL").selectExpr(
            key, "observed AS _loose"
        )
        df = df.join(partial_df, key, "left").selectExpr(
            "* EXCEPT (_loose)", f"coalesce(_loose, 0) AS only_{key}"
        )

    for iterations in batched(range(max_iterations), _ITERATIONS_PER_CHECK):
        for iteration in iterations:
            # Alternate the key order to reuse the previous iteration's partitioning and halve the shuffles.
            df = _run_em_step(
                df, (col_key, row_key) if iteration % 2 else (row_key, col_key)
            )
        df, metrics = materialize_and_measure(
            df, change="coalesce(max(abs(estimated - previous) / estimated), 0)"
        )
        release(checkpoint_df)
        checkpoint_df = df
        if metrics["change"] <= tolerance:
            break
    return df.selectExpr(row_key, col_key, "observed", "estimated")


def _run_em_step(df: DataFrame, keys: tuple[str, str]) -> DataFrame:
    df = with_columns(df, previous="estimated", estimated="double(observed)")
    for key in keys:
        share_expr = f"previous / sum(previous) OVER (PARTITION BY {key})"
        df = with_columns(df, estimated=f"estimated + only_{key} * {share_expr}")
    return df
