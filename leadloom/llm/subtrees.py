"""Per-task suffix subtrees, represented by their leaves in depth-first order (a suffix array).

The depth of two leaves' lowest common ancestor is the length of their longest common prefix (LCP).
A leaf's longest match in an earlier document is therefore the nearest such leaf on either side.
"""

import numpy as np
import pandas as pd

from leadloom.llm.batches import WordBatch


class Subtrees:
    """A word-level suffix tree over the suffixes at ``starts``, each ending with its own text."""

    def __init__(self, words: WordBatch, starts: np.ndarray):
        self._starts = starts
        self._beyond = len(words.values)
        self._ends = np.append(
            np.repeat(words.bounds[1:], words.counts()), self._beyond
        )
        self.lengths = self._ends[starts] - starts

        # Prefix doubling: level n ranks the 2 ** n words starting at each position, in depth-first order.
        positions = np.arange(self._beyond + 1)
        self._levels = [np.append(words.coded()[0] + 1, 0).astype(np.int32)]
        while (prefix_length := 1 << len(self._levels) - 1) < self.lengths.max():
            ranks = self._levels[-1].astype(np.int64)
            next_ranks, _ = pd.factorize(
                ranks << 32 | ranks[self._ahead(positions, prefix_length)], sort=True
            )
            self._levels.append(next_ranks.astype(np.int32))

    def shared_depths(self, other_leaves: np.ndarray) -> np.ndarray:
        """Return the LCP length between each leaf and its counterpart in ``other_leaves``."""
        depths = np.zeros(len(self._starts), np.int64)
        for level, ranks in reversed(list(enumerate(self._levels))):
            positions = self._ahead(self._starts, depths)
            other_positions = self._ahead(self._starts[other_leaves], depths)
            depths += (ranks[positions] == ranks[other_positions]) << level
        return np.minimum(depths, self.lengths)

    def deepest_with_earlier(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return each leaf's maximum LCP length with any leaf that has a smaller document ID."""
        sorted_leaves = np.argsort(self._levels[-1][self._starts])
        id_ranks = pd.factorize(doc_ids, sort=True)[0].astype(np.int32)
        depths = np.zeros(len(doc_ids), np.int64)
        for leaves in (sorted_leaves, sorted_leaves[::-1]):
            nearest = np.empty_like(leaves)
            nearest[leaves] = np.append(leaves, -1)[
                _previous_smaller_indices(id_ranks[leaves])
            ]
            depths = np.maximum(depths, self.shared_depths(nearest) * (nearest >= 0))
        return depths

    def _ahead(self, positions: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
        next_positions = positions + steps
        return np.where(
            next_positions < self._ends[positions], next_positions, self._beyond
        )


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's nearest preceding smaller value, or -1. Values must be >= 0."""
    # Sparse table: level n holds the minimum of the 2 ** n values before each position.
    levels = [np.append(np.int32(-1), values)]
    while (window_size := 1 << len(levels) - 1) < len(values):
        shifted = np.append(
            np.full(window_size, -1, np.int32), levels[-1][:-window_size]
        )
        levels.append(np.minimum(levels[-1], shifted))
    positions = np.arange(len(values))
    for level, minima in reversed(list(enumerate(levels))):
        positions -= (minima[positions] >= values) << level
    return positions - 1
