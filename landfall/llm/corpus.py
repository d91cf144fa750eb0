"""Helpers for running vectorized code over document texts and joining the results back to the documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.operators.joins import join_null_safe
from landfall.operators.skew import HotKeys
from landfall.session import ship_package
from landfall.storage.scratch import materialize_and_measure

# Per-word arrays use roughly 20x the memory of the text, so tasks process this many bytes of text at a time.
SLICE_BYTES = 2 * 1024 * 1024

# For steps that store several entries per word, such as shingles or stems.
SMALL_SLICE_BYTES = SLICE_BYTES // 4

BROADCAST_ROWS = 500_000
DOCUMENTS_PER_SALT = 128


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` bytes of ``text`` each."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain lists of columns in ``schema`` order."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks, so an idle worker would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to each slice of ``df`` to produce the columns of ``schema``. Requires a ``text`` column."""
    return map_batches(
        df, lambda batches: map(function, slice_batches(batches, slice_bytes)), schema
    )


def get_hot_join_keys(
    counts: DataFrame, keys: Sequence[str], count_column: str
) -> HotKeys:
    """Find the join keys shared by enough documents to need salting."""
    return HotKeys.find(counts, keys, count_column, rows_per_salt=DOCUMENTS_PER_SALT)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize narrow per-document results, with a broadcast hint if they are small, to avoid shuffling the texts."""
    materialized, metrics = materialize_and_measure(df, row_count="count(*)")
    return (
        materialized.hint("broadcast")
        if metrics["row_count"] <= BROADCAST_ROWS
        else materialized
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the ``rejected`` documents with a null-safe anti join on ``doc_id``, preserving all columns."""
    packed = docs.selectExpr("doc_id", "struct(*) AS document")
    return join_null_safe(
        packed, materialize_for_join(rejected.select("doc_id")), ["doc_id"], "anti"
    ).select("document.*")
