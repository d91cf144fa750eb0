"""Join helpers."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.storage import files

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def fits_size_limit(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether ``df`` is backed by input files totalling at most ``limit_bytes``. Triggers no Spark job.

    Intended for scans, filters and aggregations of stored tables, where input file size is an upper bound.
    """
    paths = df.inputFiles()
    sizes = (
        files.size_in_bytes(df.sparkSession, files.from_uri(path)) for path in paths
    )
    return bool(paths) and all(
        running_total <= limit_bytes for running_total in accumulate(sizes)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files are small; otherwise Spark uses a shuffle join."""
    return df.hint("broadcast") if fits_size_limit(df, BROADCAST_LIMIT_BYTES) else df


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. Each join key appears once in the result."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_condition, how
    ).drop(*right_keys.values())
