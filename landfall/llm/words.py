"""Represent the words of a batch of texts as flat arrays for vectorized processing, without a per-word Python loop."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from landfall.operators.hashing import mix64

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The base must be odd to be invertible modulo 2 ** 64; this is the 64-bit golden ratio constant.
_HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true at positions covered by at least one half-open span."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def hash_strings(
    strings: pa.Array, hash_fn: Callable[[bytes], int] = xxh3_64_intdigest
) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string's UTF-8 bytes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(hash_fn, values), np.uint64, len(values))


class RollingHash:
    """Karp-Rabin rolling hash over a sequence of unsigned 64-bit integers. Hashes any window in constant time."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.full(len(values) + 1, _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(values), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * inverse_powers)]
        )

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        return mix64(
            (self._sums[starts + length] - self._sums[starts]) * self._powers[starts]
        )


@dataclass(frozen=True)
class RaggedLayout:
    """Offsets into a flat array: text ``i`` spans the positions ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each position belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start of every sliding window of size ``length`` that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


@dataclass(frozen=True)
class Words(RaggedLayout):
    """The raw words of a batch of texts, in their original order."""

    strings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        strings = word_lists.flatten()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        non_empty = pc.binary_length(strings).to_numpy() > 0
        return (
            cls(offsets, strings)
            if non_empty.all()
            else cls(offsets, strings).where(non_empty)
        )

    def where(self, mask: np.ndarray) -> "Words":
        return Words(lengths_to_offsets(mask)[self.bounds], self.strings.filter(mask))

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> "Words":
        """Extract each of the given word spans as a separate text."""
        return Words(
            lengths_to_offsets(lengths),
            self.strings.take(concat_ranges(starts, lengths)),
        )

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(
            pa.LargeListArray.from_arrays(self.bounds, self.strings), " "
        )

    def tokens(self) -> "Tokens":
        encoded = self.strings.dictionary_encode()
        return Tokens(self.bounds, encoded.dictionary, encoded.indices.to_numpy())


@dataclass(frozen=True)
class Tokens(RaggedLayout):
    """Dictionary-encoded words, so that expensive operations run once per distinct word."""

    vocabulary: pa.Array
    codes: np.ndarray

    def normalised(self, pattern: str, replacement: str = " ") -> "Tokens":
        """Lowercase the words, replace the matches of an RE2 pattern, and split on any resulting whitespace."""
        normalised_vocab = pc.replace_substring_regex(
            pc.utf8_lower(self.vocabulary), pattern, replacement
        )
        subtokens = Words.of(normalised_vocab).tokens()
        lengths = subtokens.counts[self.codes]
        codes = subtokens.codes[concat_ranges(subtokens.bounds[self.codes], lengths)]
        return Tokens(
            lengths_to_offsets(lengths)[self.bounds], subtokens.vocabulary, codes
        )

    def hashes(self) -> np.ndarray:
        """Return a hash of each token. Unlike dictionary codes, hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]
