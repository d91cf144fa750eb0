"""A bounded-size Bloom filter for 64-bit hashes. Lookups can return false positives but never false negatives."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from landfall.operators.grouping import summarise

# 2 ** 22 cells take 32 MB. Beyond roughly ten million keys the filter still works, but with more false positives.
_MAX_ADDRESS_BITS = 22
_MIN_ADDRESS_BITS = 12

# Offsets of the six-bit fields in a key. Each field selects one bit to set in the key's cell.
_FIELD_SHIFTS = (0, 6, 12, 18)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: a key's high bits select one 64-bit cell, so a lookup needs a single memory read."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: str, key_count: int) -> "BloomFilter":
        """Build a filter from a bigint column of about ``key_count`` uniform hashes, collecting only the cells."""
        address_bits = min(
            max((4 * key_count).bit_length(), _MIN_ADDRESS_BITS), _MAX_ADDRESS_BITS
        )
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in _FIELD_SHIFTS
        )
        address = f"shiftrightunsigned({key}, {64 - address_bits}) AS address"
        nonzero_cells = summarise(df, [address], bits=f"bit_or({bitmask})").toArrow()
        cells = np.zeros(2**address_bits, np.int64)
        cells[nonzero_cells["address"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells[
            (keys >> np.uint64(65 - len(self.cells).bit_length())).view(np.int64)
        ]
        all_bits_set = np.ones(len(keys), np.uint64)
        for shift in _FIELD_SHIFTS:
            all_bits_set &= cells >> ((keys >> np.uint64(shift)) & np.uint64(63))
        return all_bits_set.astype(bool)
