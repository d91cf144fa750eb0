"""Hashing arrays of numbers inside tasks."""

import numpy as np

# The shifts and multipliers of the SplitMix64 finaliser.
_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit numbers one to one onto numbers that look random."""
    for shift, factor in _ROUNDS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values
