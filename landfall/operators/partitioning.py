"""Repartitioning helpers for cases where adaptive query execution (AQE) would choose too few partitions.

AQE sizes a stage by its input, so a step that explodes a small table would run as a single task. It also never
exceeds the session's shuffle partition count, however many groups each task then has to hold.
"""

import math

from pyspark.sql import DataFrame

_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 5_000_000
_MOST_ROWS_HELD_PER_TASK = 500_000


def repartition_by_hash(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into ``defaultParallelism`` partitions."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_by_range(df: DataFrame, *keys: str, output_rows: int) -> DataFrame:
    """Range-partition by ``keys``, with a partition count suited to writing about ``output_rows`` rows in total."""
    return df.repartitionByRange(
        _partition_count(df, output_rows, _MAX_ROWS_PER_TASK), *keys
    )


def repartition_by_size(df: DataFrame, *keys: str, row_count: int) -> DataFrame:
    """Hash-partition about ``row_count`` rows, scaling the partition count to keep partition size bounded.

    Intended for nearly unique keys, which gain nothing from map-side aggregation. A subsequent aggregation or join
    on these keys needs no further shuffle.
    """
    return df.repartition(
        _partition_count(df, row_count, _MOST_ROWS_HELD_PER_TASK), *keys
    )


def _partition_count(df: DataFrame, row_count: int, max_rows_per_task: int) -> int:
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, math.ceil(row_count / max_rows_per_task))
