"""Exact substring deduplication across documents, using a prefix-partitioned, word-level suffix tree.

1. Prune suffixes that cannot start a repeated window (see ``lone_suffixes``).
2. Count the prefixes of the remaining suffixes. Extend any prefix with too many suffixes for one group until its
   parts fit, then hash-partition the resulting variable-length prefixes into groups.
3. Build each group's subtree in one task from the actual words, so hash collisions cannot cause false matches.
   Deep internal nodes represent repeated windows, and their leaves are the positions where those windows occur.
4. Merge matches that are consecutive in both documents into maximal repeats.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.bloom import BloomFilter
from landfall.llm.corpus import (
    select_id_and_text,
    map_batches,
    map_texts,
    slice_batches,
)
from landfall.llm.lone_suffixes import find_candidate_passages
from landfall.llm.suffix_tree import Subtree
from landfall.llm.words import RollingHash, Words, coverage_mask
from landfall.operators.grouping import summarise
from landfall.operators.hashing import mix64
from landfall.session import changed_settings
from landfall.storage.scratch import materialize, materialize_and_measure, release

MIN_WORDS = 13
GROUP_SUFFIXES = 100_000

# Cap each prefix at 1 / _PREFIXES_PER_GROUP of a group so that hash partitioning produces balanced groups.
_PREFIXES_PER_GROUP = 2
_MIN_GROUP_SIZE = 2_000

# Cap the task count: groups are sized to fit in memory, so a large corpus has too many to run one task per group.
_TASKS_PER_SHUFFLE_PARTITION = 8

# Small blocks compress poorly, so each task buffers this many bytes of suffixes before splitting them by group.
_BUFFER_BYTES = 64 * 1024 * 1024
_BATCHES_PER_FLUSH = 16

_DOCUMENT_KEYS = ["doc_id", "variant"]
_POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("variant", "<i4"), ("start", "<u4")])
_SUFFIX_DTYPE = np.dtype(
    [
        ("group", "<i4"),
        ("head", "<u4"),
        ("tail", "<u4"),
        ("place", f"V{_POSITION_DTYPE.itemsize}"),
    ]
)
_BLOCK_SCHEMA = "group long, places binary, paths binary"
_LEAF_SCHEMA = "doc_id long, variant int, start long, source_id long, source_start long, split_path string"

# Each step's result is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Return ``doc_id, start, length, source_id, source_start`` for passages found in a document with a smaller id.

    Offsets and lengths are in words, which are compared without normalisation. Each window of ``min_words`` words is
    matched to its first occurrence in the document with the smallest id, and a repeat extends while its windows match
    consecutive positions there. Repeats may overlap. A task holds about ``group_suffixes`` suffixes at a time.

    Null and short texts have no windows. Rows that share an id are not matched against each other, and duplicate rows
    are reported once. Rows with a null id are ignored.
    """
    return _compute_repeats(_with_variant_hash(docs), min_words, group_suffixes).drop(
        "variant"
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Remove the passages found by ``find_repeats`` and return ``doc_id, n_words, n_removed, text`` for every row.

    ``text`` is the remaining words joined by single spaces, or empty for null text. Repeats are detected in the
    original input only. Duplicate rows get identical results, and rows with a null id keep all their words.
    """
    docs = _with_variant_hash(docs)
    repeats = _compute_repeats(docs, min_words, group_suffixes)
    spans = summarise(
        repeats, _DOCUMENT_KEYS, spans="collect_list(struct(start, length))"
    )
    docs_with_spans = docs.join(spans.hint("shuffle_hash"), _DOCUMENT_KEYS, "left")
    return map_texts(
        docs_with_spans,
        _remove_spans,
        "doc_id long, n_words long, n_removed long, text string",
    )


@dataclass(frozen=True)
class _PrefixPartitioner:
    """Assigns a partitioning prefix to each suffix. ``crowded[i]`` holds the hot prefixes of ``lengths[i]`` words.

    The Bloom filters are bounded in size. A false positive extends a prefix needlessly, but consistently across tasks.
    """

    depth: int
    groups: int
    crowded: tuple[BloomFilter, ...] = ()
    salts: int = 1

    @property
    def lengths(self) -> list[int]:
        return [
            *(2**power for power in range((self.depth - 1).bit_length())),
            self.depth,
        ]

    def prefixes(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return suffix start offsets, their prefix hashes, and the indices of suffixes that matched every filter."""
        starts = words.window_starts(self.depth)
        hashes = RollingHash(words.tokens().hashes())
        prefixes = hashes.at(starts, 1)
        hot_indices = np.arange(len(starts))
        for bloom_filter, next_length in zip(
            self.crowded, [*self.lengths[1:], self.depth]
        ):
            hot_indices = hot_indices[bloom_filter.may_hold(prefixes[hot_indices])]
            prefixes[hot_indices] = hashes.at(starts[hot_indices], next_length)
        return starts, prefixes, hot_indices


def _with_variant_hash(docs: DataFrame) -> DataFrame:
    """Add a short hash of the text as ``variant`` to distinguish rows that share an id."""
    return select_id_and_text(docs).selectExpr(
        "doc_id", "hash(text) AS variant", "text"
    )


def _compute_repeats(docs: DataFrame, min_words: int, group_suffixes: int) -> DataFrame:
    if min_words < 1 or group_suffixes < _PREFIXES_PER_GROUP:
        raise ValueError(
            f"min_words must be at least 1, and group_suffixes at least {_PREFIXES_PER_GROUP}"
        )
    with changed_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        passages = find_candidate_passages(docs.where("doc_id IS NOT NULL"), min_words)
        suffix_blocks = _in_groups(
            passages, _partition(passages, min_words, group_suffixes)
        )
        leaves = materialize(
            map_batches(
                suffix_blocks, partial(_search_subtrees, depth=min_words), _LEAF_SCHEMA
            )
        )
        release(passages)
        repeats = materialize(
            _merge_consecutive_matches(_merge_split_nodes(leaves), min_words)
        )
        release(leaves)
    return repeats


def _partition(
    passages: DataFrame, depth: int, group_suffixes: int
) -> _PrefixPartitioner:
    """Build a partitioner by extending hot prefixes until all fit, salting any that are still hot at full depth."""
    spark = passages.sparkSession
    plan = _PrefixPartitioner(depth, groups=1)
    capacity = 0
    for _ in plan.lengths:
        broadcast_plan = spark.sparkContext.broadcast(plan)
        partial_counts = map_texts(
            passages,
            lambda batch: _count_prefixes(batch, broadcast_plan.value),
            "prefix long, n long",
        )
        counts, metrics = materialize_and_measure(
            summarise(partial_counts, ["prefix"], n="sum(n)").where(f"n > {capacity}"),
            suffixes="coalesce(sum(n), 0)",
            most="coalesce(max(n), 0)",
        )
        if not capacity:
            suffixes_per_task = metrics["suffixes"] // _shuffle_partitions(spark)
            group_size = min(group_suffixes, max(suffixes_per_task, _MIN_GROUP_SIZE))
            plan = replace(plan, groups=metrics["suffixes"] // group_size + 1)
            capacity = group_size // _PREFIXES_PER_GROUP
        if metrics["most"] <= capacity:
            release(counts)
            return plan
        hot_prefixes = BloomFilter.of(
            counts.where(f"n > {capacity}"), "prefix", metrics["suffixes"] // capacity
        )
        plan = replace(plan, crowded=(*plan.crowded, hot_prefixes))
        release(counts)
    return replace(plan, salts=math.ceil(metrics["most"] / capacity))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _count_prefixes(passages: pa.RecordBatch, plan: _PrefixPartitioner) -> list:
    _, prefixes, hot_indices = plan.prefixes(Words.of(passages["text"]))
    return list(np.unique(prefixes[hot_indices].view(np.int64), return_counts=True))


def _in_groups(passages: DataFrame, plan: _PrefixPartitioner) -> DataFrame:
    """Return suffix blocks partitioned and sorted by group, so each task holds only one group in memory at a time.

    Passages with the same leading text are co-located first, so the suffixes of duplicates compress well.
    """
    broadcast_plan = passages.sparkSession.sparkContext.broadcast(plan)
    sort_keys = [F.substring("text", 1, 40), F.col("doc_id")]
    sorted_passages = passages.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    blocks = map_batches(
        sorted_passages,
        lambda batches: _partition_suffixes(batches, broadcast_plan.value),
        _BLOCK_SCHEMA,
    )
    n_tasks = min(
        plan.groups,
        _TASKS_PER_SHUFFLE_PARTITION * _shuffle_partitions(passages.sparkSession),
    )
    return blocks.repartitionById(
        n_tasks, F.expr(f"int(pmod(group, {n_tasks}))")
    ).sortWithinPartitions("group")


def _partition_suffixes(
    batches: Iterable[pa.RecordBatch],
    plan: _PrefixPartitioner,
    buffer_bytes: int = _BUFFER_BYTES,
) -> Iterator[list]:
    """Convert passages to suffix blocks, flushing whenever the buffer reaches ``buffer_bytes``."""
    text, suffixes = bytearray(), bytearray()
    for passages in slice_batches(batches):
        batch_text, batch_suffixes = _extract_suffixes(
            passages, plan, text_before=len(text)
        )
        text += batch_text
        suffixes += batch_suffixes.tobytes()
        if len(text) + len(suffixes) >= buffer_bytes:
            yield from _build_compressed_blocks(
                bytes(text), np.frombuffer(suffixes, _SUFFIX_DTYPE)
            )
            text, suffixes = bytearray(), bytearray()
    yield from _build_compressed_blocks(
        bytes(text), np.frombuffer(suffixes, _SUFFIX_DTYPE)
    )


def _extract_suffixes(
    passages: pa.RecordBatch, plan: _PrefixPartitioner, text_before: int
) -> tuple[bytes, np.ndarray]:
    """Return the concatenated passage text and each suffix's group, position and path byte range in the text buffer.

    A window too frequent to fit in one group is salted by position, and its parts are assigned negative group ids.
    """
    words = Words.of(passages["text"])
    starts, prefixes, hot_indices = plan.prefixes(words)
    passage_indices = words.owners[starts]
    positions = np.empty(len(starts), _POSITION_DTYPE)
    for name in _DOCUMENT_KEYS:
        positions[name] = passages[name].to_numpy()[passage_indices]
    positions["start"] = (
        passages["start"].to_numpy()[passage_indices]
        + starts
        - words.bounds[passage_indices]
    )

    groups = (prefixes % np.uint64(plan.groups)).view(np.int64)
    if plan.salts > 1:
        hot_positions = positions[hot_indices]
        salts = mix64(
            hot_positions["doc_id"].view(np.uint64) + hot_positions["start"]
        ) % np.uint64(plan.salts)
        groups[hot_indices] = (
            -1 - (groups[hot_indices] + salts.view(np.int64)) % plan.groups
        )

    text, offsets = _encode_words(words)
    path_starts = text_before + offsets[starts]
    path_ends = text_before + offsets[starts + plan.depth]
    return text, np.rec.fromarrays(
        [groups, path_starts, path_ends, positions.view(_SUFFIX_DTYPE["place"])],
        _SUFFIX_DTYPE,
    )


def _build_compressed_blocks(text: bytes, suffixes: np.ndarray) -> Iterator[list]:
    """Yield batches with one compressed block of positions and one of paths for each non-empty group."""
    order = np.argsort(suffixes["group"], kind="stable")
    groups, group_offsets = np.unique(suffixes["group"][order], return_index=True)
    compress = zstandard.ZstdCompressor(level=1).compress

    def compress_group(group: int, bounds: tuple[int, int]) -> tuple[int, bytes, bytes]:
        members = suffixes.take(order[slice(*bounds)])
        paths = [
            text[start:end]
            for start, end in zip(members["head"].tolist(), members["tail"].tolist())
        ]
        return group, compress(members["place"].tobytes()), compress(b"".join(paths))

    rows = map(
        compress_group, groups.tolist(), pairwise([*group_offsets.tolist(), len(order)])
    )
    for batch in batched(rows, len(groups) // _BATCHES_PER_FLUSH + 1):
        yield list(zip(*batch))


def _encode_words(words: Words) -> tuple[bytes, np.ndarray]:
    """Return the words encoded as space-terminated UTF-8, along with the byte offset of each word."""
    text = b"".join(passage.encode() + b" " for passage in words.joined().to_pylist())
    return text, np.concatenate(
        [[0], np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1]
    )


def _search_subtrees(batches: Iterable[pa.RecordBatch], depth: int) -> Iterator[list]:
    """Yield the leaves that share their first ``depth`` words with a leaf from an earlier document.

    For nodes split across groups, all leaves are returned with their path, since the overall first leaf is unknown.
    """
    blocks = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    decompress = zstandard.ZstdDecompressor().decompress
    for group, group_blocks in groupby(blocks, key=itemgetter(0)):
        _, position_blocks, path_blocks = zip(*group_blocks)
        positions = np.frombuffer(
            b"".join(map(decompress, position_blocks)), _POSITION_DTYPE
        )
        words = Words.of(
            pa.array([decompress(block)[:-1] for block in path_blocks], pa.string())
        )

        order = np.lexsort([positions["start"], positions["doc_id"]])
        tree = Subtree.of(words.tokens().codes.reshape(-1, depth)[order])
        positions = positions[order]
        sources = positions[tree.leftmost_relatives(depth)]
        if group < 0:
            paths = words.spans(order * depth, np.full(len(positions), depth)).joined()
        else:
            is_repeat = sources["doc_id"] < positions["doc_id"]
            positions = positions[is_repeat]
            sources = sources[is_repeat]
            paths = pa.nulls(is_repeat.sum())
        yield [
            positions["doc_id"],
            positions["variant"],
            positions["start"],
            sources["doc_id"],
            sources["start"],
            paths,
        ]


def _merge_split_nodes(leaves: DataFrame) -> DataFrame:
    """Resolve each split node's leaves to its first leaf across all parts. The join is keyed by part to avoid skew."""
    join_keys = ["split_path", "source_id", "source_start"]
    split_leaves = leaves.where("split_path IS NOT NULL")
    first_leaf_expr = "min(struct(source_id, source_start)) OVER (PARTITION BY split_path) AS first_leaf"
    resolved = split_leaves.join(
        split_leaves.select(join_keys).distinct().selectExpr("*", first_leaf_expr),
        join_keys,
    )
    matches = resolved.select(*_DOCUMENT_KEYS, "start", "first_leaf.*").where(
        "source_id < doc_id"
    )
    return leaves.where("split_path IS NULL").drop("split_path").unionByName(matches)


def _merge_consecutive_matches(leaves: DataFrame, depth: int) -> DataFrame:
    with_shift = leaves.selectExpr("*", "source_start - start AS shift").repartition(
        *_DOCUMENT_KEYS
    )
    alignment_keys = [*_DOCUMENT_KEYS, "source_id", "shift"]
    run_expr = f"start - dense_rank() OVER (PARTITION BY {', '.join(alignment_keys)} ORDER BY start) AS run"
    runs = summarise(
        with_shift.selectExpr("*", run_expr),
        [*alignment_keys, "run"],
        start="min(start)",
        last="max(start)",
    )
    length_expr = f"last - start + {depth} AS length"
    return runs.selectExpr(
        *_DOCUMENT_KEYS,
        "start",
        length_expr,
        "source_id",
        "start + shift AS source_start",
    )


def _remove_spans(docs: pa.RecordBatch) -> list:
    words = Words.of(docs["text"])
    spans = docs["spans"]
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    starts = starts + np.repeat(
        words.bounds[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    remaining_words = words.where(
        ~coverage_mask(starts, starts + lengths, len(words.strings))
    )
    return [
        docs["doc_id"],
        words.counts,
        words.counts - remaining_words.counts,
        remaining_words.joined(),
    ]
