"""Greedy string tiling of one pair of token sequences.

See Wise, "String similarity via greedy string tiling and running Karp-Rabin matching", 1993.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from landfall.llm.words import RollingHash, lengths_to_offsets

_FIRST_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    item_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A sequence of token hashes with a mask of the tokens already covered by tiles."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)
        self._hashes = RollingHash(tokens)

    def free_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Return the start and hash of each window that contains no marked token."""
        marks_before = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(marks_before[length:] == marks_before[:-length])
        return zip(
            starts.tolist(), self._hashes.at(starts, length).tolist(), strict=True
        )


def greedy_string_tiling(
    item_tokens: np.ndarray, text_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to a length of ``min_match``.

    Ties are broken by earliest position in the item, then in the text. The search length grows when a much longer
    match is found and is halved after each pass, so few passes are needed.
    """
    item = _TokenSequence(item_tokens)
    text = _TokenSequence(text_tokens)
    tiles = []
    search_length = max(min_match, _FIRST_SEARCH_LENGTH)
    while True:
        matches = _find_maximal_matches(item, text, search_length)
        if matches and matches[-1].length > 2 * search_length:
            search_length = matches[-1].length
            continue
        tiles += _mark_tiles(item, text, matches, search_length)
        if search_length == min_match or item.marked.all():
            return tiles
        search_length = max(min_match, search_length // 2)


def _find_maximal_matches(
    item: _TokenSequence, text: _TokenSequence, search_length: int
) -> list[Tile]:
    """Find maximal matches of at least ``search_length`` tokens, stopping after the first one over twice that long."""
    item_starts_by_hash = defaultdict(list)
    for start, window_hash in item.free_windows(search_length):
        item_starts_by_hash[window_hash].append(start)
    matches = []
    for text_pos, window_hash in (
        text.free_windows(search_length) if item_starts_by_hash else ()
    ):
        for item_pos in item_starts_by_hash.get(window_hash, ()):
            if (
                item_pos
                and text_pos
                and _unmarked_match_mask(item, text, item_pos - 1, text_pos - 1, 1)[0]
            ):
                continue
            max_len = min(len(item.tokens) - item_pos, len(text.tokens) - text_pos)
            match_len = int(
                np.append(
                    _unmarked_match_mask(item, text, item_pos, text_pos, max_len), False
                ).argmin()
            )
            if match_len >= search_length:
                matches.append(Tile(item_pos, text_pos, match_len))
            if match_len > 2 * search_length:
                return matches
    return matches


def _mark_tiles(
    item: _TokenSequence, text: _TokenSequence, matches: list[Tile], search_length: int
) -> Iterator[Tile]:
    """Mark matches as tiles, longest first, and requeue the unmarked segments of partially covered matches."""
    queue = sorted(
        (-match_len, item_pos, text_pos) for item_pos, text_pos, match_len in matches
    )
    while queue and not item.marked.all():
        neg_length, item_pos, text_pos = heapq.heappop(queue)
        unmarked = _unmarked_match_mask(item, text, item_pos, text_pos, -neg_length)
        if unmarked.all():
            item.marked[item_pos : item_pos + len(unmarked)] = text.marked[
                text_pos : text_pos + len(unmarked)
            ] = True
            yield Tile(item_pos, text_pos, len(unmarked))
            continue
        for start, end in (
            np.flatnonzero(np.diff(unmarked, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            if end - start >= search_length:
                heapq.heappush(queue, (start - end, item_pos + start, text_pos + start))


def _unmarked_match_mask(
    item: _TokenSequence,
    text: _TokenSequence,
    item_pos: int,
    text_pos: int,
    length: int,
) -> np.ndarray:
    """Return a mask over ``length`` token pairs that is true where both tokens are equal and unmarked."""
    item_slice = slice(item_pos, item_pos + length)
    text_slice = slice(text_pos, text_pos + length)
    return (item.tokens[item_slice] == text.tokens[text_slice]) & ~(
        item.marked[item_slice] | text.marked[text_slice]
    )
