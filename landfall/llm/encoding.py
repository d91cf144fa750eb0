"""Encode batches of texts as token ids using a ``tokenizers`` vocabulary file."""

import json
import string
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from landfall.llm.words import lengths_to_offsets

# Entry and byte limits for an encoder's piece cache. Exceeding either evicts the most recently added half.
_MOST_PIECES = 600_000
_MAX_PIECE_BYTES = 16 * 1024 * 1024

_STRINGS_PER_CALL = 10_000

# Non-ASCII Unicode whitespace code points.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_BOUNDARY_PUNCTUATION = np.isin(np.arange(256), list(b",.;:!?#$%&*)"))
_IS_ALPHANUMERIC = np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)
_IS_MULTIBYTE_SPACE_SUFFIX = np.isin(
    np.arange(2**16),
    [int.from_bytes(chr(space).encode()[-2:]) for space in _MULTIBYTE_SPACES],
)


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level BPE tokenizer never merges across the start of whitespace, or from a letter or digit into
    punctuation. For these tokenizers, texts are pre-split at those boundaries and each distinct piece is encoded once
    and cached, which is several times faster. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._in_pieces = _supports_presplitting(json.loads(tokenizer_json))
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets into it. Null texts are treated as empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        if not self._in_pieces:
            ids = self._encode_each(texts)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        pieces, text_offsets = _presplit_texts(texts)
        ids = self._look_up(pieces)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        while len(self._known) > _MOST_PIECES or self._known.nbytes > _MAX_PIECE_BYTES:
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        # Dictionary encoding orders values by first occurrence, so cached pieces keep their indices.
        cached_count = len(self._known)
        dict_array = pa.concat_arrays([self._known, pieces]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(dict_array.dictionary[cached_count:])]
        )
        self._known, self._known_ids = dict_array.dictionary, ids
        return ids.take(dict_array.indices[cached_count:])

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        ids = [
            encoding.ids
            for batch in batched(
                strings.to_numpy(zero_copy_only=False), _STRINGS_PER_CALL
            )
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return pa.LargeListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1])
        )


def _supports_presplitting(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    added_texts = pa.array(
        [token["content"] for token in added_tokens], pa.large_string()
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not model.get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(_presplit_texts(added_texts)[0]) == len(added_texts)
    )


def _presplit_texts(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat, zero-copy array of pieces, and return it with the per-text offsets."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]

    candidates = (
        np.flatnonzero((_IS_SPACE | _IS_BOUNDARY_PUNCTUATION).take(data[2:])) + 2
    )
    prev_bytes = data[candidates - 1]
    after_space = (
        _IS_SPACE[prev_bytes]
        | _IS_MULTIBYTE_SPACE_SUFFIX[
            data[candidates - 2].astype(np.uint16) << 8 | prev_bytes
        ]
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[candidates] = np.where(
        _IS_SPACE[data[candidates]], ~after_space, _IS_ALPHANUMERIC[prev_bytes]
    )
    is_split[offsets - offsets[0]] = True

    splits = np.flatnonzero(is_split) + offsets[0]
    return pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data_buffer
    ), np.searchsorted(splits, offsets)
