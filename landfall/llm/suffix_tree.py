"""One subtree of a corpus's word-level suffix tree, built in memory within a task.

The tree is truncated: suffixes are limited to a fixed number of words. As in Mansour et al., "ERA: efficient
serial and parallel suffix tree construction for very long strings", 2011, it is stored as its leaves in sorted
order (a suffix array) and the longest common prefix (LCP) length of each leaf with the previous one.
"""

from dataclasses import dataclass

import numpy as np

from landfall.llm.words import RaggedLayout


@dataclass(frozen=True)
class Subtree:
    """``leaves`` is the suffix array; ``branch_depths[i]`` is the LCP length in words of leaves ``i - 1`` and ``i``."""

    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def of(cls, suffixes: np.ndarray) -> "Subtree":
        """Build the tree from a matrix with one row of word codes per suffix. Equal suffixes keep their order."""
        suffixes = np.ascontiguousarray(suffixes)
        leaves = np.argsort(
            suffixes.view(f"S{suffixes.shape[1] * suffixes.itemsize}").ravel(),
            kind="stable",
        )
        sorted_suffixes = suffixes[leaves]
        lcp_lengths = np.logical_and.accumulate(
            sorted_suffixes[1:] == sorted_suffixes[:-1], axis=1
        ).sum(axis=1)
        return cls(leaves, np.concatenate([[0], lcp_lengths]))

    def nodes_at(self, depth: int) -> RaggedLayout:
        """Group the leaves by their shallowest ancestor at least ``depth`` words below the root.

        A node with several leaves is an internal node: its path is a repeated passage with one occurrence per leaf.
        """
        return RaggedLayout(
            np.append(np.flatnonzero(self.branch_depths < depth), len(self.leaves))
        )

    def leftmost_relatives(self, depth: int) -> np.ndarray:
        """Map each suffix to the leftmost leaf of its node in ``nodes_at(depth)``."""
        nodes = self.nodes_at(depth)
        leftmost_leaves = np.empty_like(self.leaves)
        leftmost_leaves[self.leaves] = self.leaves[nodes.bounds[nodes.owners]]
        return leftmost_leaves
