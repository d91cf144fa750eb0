"""Prune suffixes that cannot start a repeated window before building the suffix tree.

Every window of words has an *anchor*: its sub-window with the smallest hash (a minimizer; Roberts et al., "Reducing
storage requirements for biological sequence comparison", 2004). Identical windows have identical anchors, so a
window whose anchor is selected at only one position in the corpus is unique. Adjacent windows usually share an
anchor, which makes counting anchors much cheaper than shuffling suffixes.

This is only a prefilter. The suffix tree determines whether the remaining candidates actually repeat.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.llm.corpus import map_texts
from landfall.llm.words import RollingHash, Words, coverage_mask
from landfall.operators.grouping import summarise
from landfall.storage.scratch import materialize, release

# A run of windows is packed into one integer: start * _RUN_BASE + length.
_RUN_BASE = 2**16

_ANCHOR_SCHEMA = "anchor long, doc_id long, variant int, run long"
_PASSAGE_SCHEMA = "doc_id long, variant int, start long, text string"


def find_candidate_passages(docs: DataFrame, window_words: int) -> DataFrame:
    """Return materialized ``doc_id, variant, start, text`` passages covering every potentially repeated window.

    ``docs`` has ``doc_id, variant, text`` and is scanned twice. ``start`` is a word offset; ``text`` is space-joined.
    """
    anchors = map_texts(
        docs, partial(_compute_anchors, window_words=window_words), _ANCHOR_SCHEMA
    )
    position_aggs = {name: f"min({name})" for name in ("doc_id", "variant", "run")}
    unique_runs = (
        summarise(anchors, ["anchor"], uses="count(*)", **position_aggs)
        .where("uses = 1")
        .select(*position_aggs)
    )
    grouped_runs = summarise(
        unique_runs.repartition("doc_id", "variant"),
        ["doc_id", "variant"],
        runs="collect_list(run)",
    )
    runs_by_doc = materialize(grouped_runs)
    docs_with_runs = docs.join(
        runs_by_doc.hint("shuffle_hash"), ["doc_id", "variant"], "left"
    )
    passages = materialize(
        map_texts(
            docs_with_runs,
            partial(_extract_passages, window_words=window_words),
            _PASSAGE_SCHEMA,
        )
    )
    release(runs_by_doc)
    return passages


def _compute_anchors(docs: pa.RecordBatch, window_words: int) -> list:
    """Return one row per run of consecutive windows that share an anchor."""
    tokens = Words.of(docs["text"]).tokens()
    anchor_words = max(window_words // 2, 1)
    hashes = RollingHash(tokens.hashes()).at(
        np.arange(len(tokens.codes) - anchor_words + 1), anchor_words
    )
    starts = tokens.window_starts(window_words)
    anchor_starts = starts
    if len(starts):
        subwindow_hashes = np.lib.stride_tricks.sliding_window_view(
            hashes, window_words - anchor_words + 1
        )
        anchor_starts = starts + subwindow_hashes.argmin(axis=1)[starts]

    run_offsets = np.flatnonzero(np.diff(anchor_starts, prepend=-1))
    doc_indices = tokens.owners[starts[run_offsets]]
    runs = (starts[run_offsets] - tokens.bounds[doc_indices]) * _RUN_BASE + np.diff(
        run_offsets, append=len(starts)
    )
    return [
        hashes[anchor_starts[run_offsets]].view(np.int64),
        docs["doc_id"].take(doc_indices),
        docs["variant"].take(doc_indices),
        runs,
    ]


def _extract_passages(docs: pa.RecordBatch, window_words: int) -> list:
    words = Words.of(docs["text"])
    run_starts, run_lengths = np.divmod(docs["runs"].flatten().to_numpy(), _RUN_BASE)
    run_starts = run_starts + np.repeat(
        words.bounds[:-1], docs["runs"].value_lengths().fill_null(0).to_numpy()
    )
    starts = words.window_starts(window_words)
    starts = starts[
        ~coverage_mask(run_starts, run_starts + run_lengths, len(words.strings))[starts]
    ]

    doc_indices = words.owners[starts]
    passage_offsets = np.flatnonzero(np.diff(starts + doc_indices, prepend=-2) > 1)
    texts = words.spans(
        starts[passage_offsets],
        np.diff(passage_offsets, append=len(starts)) + window_words - 1,
    ).joined()
    doc_indices = doc_indices[passage_offsets]
    return [
        docs["doc_id"].take(doc_indices),
        docs["variant"].take(doc_indices),
        starts[passage_offsets] - words.bounds[doc_indices],
        texts,
    ]
