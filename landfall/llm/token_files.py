"""Store a corpus as flat files of token ids that a trainer can memory-map.

A folder holds three files per shard and a Parquet table ``manifest``:

- ``<name>.tokens``: the concatenated token ids of the shard's documents, as little-endian unsigned integers of
  ``bytes_per_id`` bytes, with no header.
- ``<name>.offsets``: the start offset of each document in that file plus the final end offset, in tokens, as
  little-endian unsigned 64-bit integers, with no header.
- ``<name>.docs``: the ``doc_id`` of each document, as an Arrow IPC stream.
- ``manifest``: ``shard, name, bytes_per_id, n_docs, n_tokens, doc_base, token_base``. The bases are prefix sums
  over the shards, so the shards can be read as one stream ordered by ``doc_id``.

Each task attempt writes under a unique name and the manifest is committed last, so a failed or retried task
leaves only orphaned files at worst. Tasks access the folder through ``pyarrow.fs``.
"""

import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.corpus import (
    SLICE_BYTES,
    select_id_and_text,
    map_batches,
    slice_batches,
)
from landfall.llm.encoding import Encoder
from landfall.storage import files

_SHARD_SCHEMA = "shard int, name string, bytes_per_id int, n_docs long, n_tokens long"
_DOC_ID_SCHEMA = pa.schema({"doc_id": pa.int64()})
_OFFSET_BYTES = 8


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder written by ``write_token_files``."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(
            f"{_SHARD_SCHEMA}, doc_base long, token_base long"
        ).parquet(f"{self.folder}/manifest")

    def read(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for every document; ``start`` is its global token offset."""
        return self._per_document(
            lambda ids, offsets: pa.LargeListArray.from_arrays(offsets, ids),
            "ids array<long>",
        )

    def checksums(self) -> DataFrame:
        """Like ``read``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""
        return self._per_document(
            lambda ids, offsets: [
                zlib.crc32(doc) for doc in np.split(ids.astype("<u4"), offsets[1:-1])
            ],
            "ids_crc32 long",
        )

    def _per_document(
        self,
        build_column: Callable[[np.ndarray, np.ndarray], Iterable],
        column_ddl: str,
    ) -> DataFrame:
        uri = files.to_uri(self.spark, self.folder)

        def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                for doc_ids, offsets, ids in read_shard(
                    uri, shard["name"], shard["bytes_per_id"]
                ):
                    starts = shard["token_base"] + offsets[:-1]
                    yield [
                        doc_ids,
                        starts,
                        np.diff(offsets),
                        build_column(ids, offsets - offsets[0]),
                    ]

        manifest = self.manifest()
        partitioned = manifest.repartitionByRange(max(manifest.count(), 1), "shard")
        return map_batches(
            partitioned,
            read_shards,
            f"doc_id long, start long, n_tokens long, {column_ddl}",
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shards: int | None = None,
) -> TokenFiles:
    """Tokenize each ``text`` without truncation, append ``end_id``, and write the token ids ordered by ``doc_id``.

    ``folder`` must not already contain token files. ``tokenizer_file`` only needs to exist on the driver. Token ids
    use two bytes if they all fit, otherwise four. The documents are range-partitioned into ``shards`` partitions
    (chosen by Spark by default), and each task streams its partition to the files.

    A null or empty text is encoded as just ``end_id``. Duplicate rows are preserved, as multi-epoch data mixes
    require. Null ids sort first, and ties are broken by a hash of the text. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must be an unsigned 32-bit number")
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    bytes_per_id = 2 if max(encoder.largest_id(), end_id) < 2**16 else 4
    encoder_bc = spark.sparkContext.broadcast(encoder)
    uri = files.to_uri(spark, folder)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*([shards] if shards else []), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shard_stats = map_batches(
        sorted_docs,
        lambda batches: _write_shard(
            batches, uri, encoder_bc.value, end_id, bytes_per_id
        ),
        _SHARD_SCHEMA,
    )
    # These unpartitioned windows run in a single task, but only process one row per shard.
    manifest = shard_stats.selectExpr(
        "*",
        "sum(n_docs) OVER (ORDER BY shard) - n_docs AS doc_base",
        "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS token_base",
    )
    manifest.write.parquet(f"{folder}/manifest")
    return TokenFiles(spark, folder)


def read_shard(
    folder_uri: str, name: str, bytes_per_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield a shard in batches of document ids, document boundary offsets, and the token ids those offsets span.

    Offsets and token ids are views of the memory-mapped files. Non-local file systems fall back to range reads.
    """
    filesystem, folder = resolve_filesystem(folder_uri)
    open_file = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with (
        open_file(f"{folder}/{name}.tokens") as token_file,
        open_file(f"{folder}/{name}.offsets") as offset_file,
        open_file(f"{folder}/{name}.docs") as doc_file,
    ):
        docs_read = 0
        for batch in pa.ipc.open_stream(doc_file):
            offsets = _read_numbers(
                offset_file, _OFFSET_BYTES, docs_read, docs_read + len(batch) + 1
            ).view("<i8")
            yield batch["doc_id"], offsets, _read_numbers(
                token_file, bytes_per_id, offsets[0], offsets[-1]
            )
            docs_read += len(batch)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark URI, rewriting S3 schemes that Arrow does not support."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def _read_numbers(
    file: pa.NativeFile, byte_width: int, start: int, end: int
) -> np.ndarray:
    file.seek(start * byte_width)
    return np.frombuffer(
        file.read_buffer((end - start) * byte_width), f"<u{byte_width}"
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    folder_uri: str,
    encoder: Encoder,
    end_id: int,
    bytes_per_id: int,
) -> Iterator[list]:
    chunks = slice_batches(batches, 2 * SLICE_BYTES)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    filesystem, folder = resolve_filesystem(folder_uri)
    filesystem.create_dir(folder)
    shard = TaskContext.get().partitionId()
    n_docs = 0
    n_tokens = 0
    name = f"shard-{shard:06d}-{uuid4().hex[:12]}"
    with (
        filesystem.open_output_stream(f"{folder}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{folder}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{folder}/{name}.docs") as doc_file,
        pa.ipc.new_stream(doc_file, _DOC_ID_SCHEMA) as doc_id_writer,
    ):
        offset_file.write(bytes(_OFFSET_BYTES))
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder.encode(chunk["text"])
            end_offsets = n_tokens + np.cumsum(np.diff(offsets) + 1)
            token_file.write(
                np.insert(ids.astype(f"<u{bytes_per_id}"), offsets[1:], end_id)
            )
            offset_file.write(end_offsets.astype(f"<u{_OFFSET_BYTES}"))
            doc_id_writer.write_batch(
                pa.record_batch([chunk["doc_id"]], schema=_DOC_ID_SCHEMA)
            )
            n_docs, n_tokens = n_docs + len(chunk), int(end_offsets[-1])
    yield [[shard], [name], [bytes_per_id], [n_docs], [n_tokens]]
