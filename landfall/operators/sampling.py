"""Deterministic stratified sampling with exact sample sizes."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from landfall.operators.grouping import summarise
from landfall.operators.joins import broadcast_if_small
from landfall.storage.scratch import materialize

_BIN_BITS = 18


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    id_cols: Sequence[str],
    inverse_rate: int,
    seed: int,
) -> DataFrame:
    """Sample ``ceil(n / inverse_rate)`` of each stratum's n distinct rows, adding ``stratum_rows`` and ``weight``.

    ``strata_cols`` must be non-null, and rows in a stratum with equal ``id_cols`` must be exact duplicates. Rows with
    the lowest seeded hash of these columns are selected, so the sample is independent of row order and partitioning.

    To avoid sorting whole strata, a histogram of the hashes locates the cutoff bin where each stratum reaches its
    quota. All rows in lower bins are selected, so only the cutoff bin needs ranking.
    """
    hash_expr = f"shiftrightunsigned(xxhash64({seed:d}L, {', '.join([*strata_cols, *id_cols])}), 1)"
    # Large strata reach their quota well below twice the sampling rate, so all higher hashes can share one bin.
    overflow_bin = math.ceil(2 * 2**_BIN_BITS / inverse_rate)
    hashed = df.selectExpr("*", f"{hash_expr} AS _lot")
    hashed = hashed.selectExpr(
        "*", f"least(shiftright(_lot, {63 - _BIN_BITS}), {overflow_bin}) AS _bin"
    )

    partition_clause = f"PARTITION BY {', '.join(strata_cols)}"
    histogram = summarise(
        hashed.selectExpr(*strata_cols, *id_cols, "_bin").distinct(),
        [*strata_cols, "_bin"],
        n="count(*)",
    )
    cumulative = histogram.selectExpr(
        "*",
        f"sum(n) OVER ({partition_clause}) AS stratum_rows",
        f"sum(n) OVER ({partition_clause} ORDER BY _bin) - n AS lower",
    ).selectExpr(
        "*", f"(stratum_rows + {inverse_rate - 1:d}) DIV {inverse_rate:d} AS quota"
    )
    cutoffs = cumulative.where("lower < quota AND quota <= lower + n").selectExpr(
        *strata_cols,
        "_bin AS _cut",
        "quota - lower AS _from_cut",
        "stratum_rows",
        "stratum_rows / quota AS weight",
    )

    candidates = (
        hashed.join(broadcast_if_small(materialize(cutoffs)), list(strata_cols))
        .where("_bin <= _cut")
        .distinct()
    )
    ranked = candidates.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause}, _bin ORDER BY _lot, {', '.join(id_cols)}) AS _place",
    )
    return ranked.where("_bin < _cut OR _place <= _from_cut").selectExpr(
        *df.columns, "stratum_rows", "weight"
    )
