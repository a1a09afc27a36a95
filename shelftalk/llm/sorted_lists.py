"""Per-shard top-k search within score ranges, using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each dimension has a list of row indices sorted by that component. A search scans the lists in parallel, descending
where the anchor's component is positive and ascending where it is negative, and computes the full score of each new
row. The components at the current depth give a *threshold*, an upper bound on the score of any unseen row, so a
window is complete once the threshold is below its k-th score. The comparison must be strict, or an unseen row could
tie and have a smaller key.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from shelftalk.llm.exact_scores import inner_products

_INITIAL_DEPTH = 16


@dataclass
class ScoreWindow:
    """The running top ``k`` rows with scores in ``[low, high]``, highest first. Either bound may be infinite."""

    low: int | float
    high: int | float
    k: int
    rows: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def offer(self, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k and raise ``low`` to the k-th score. Ties go to the lower row index."""
        in_range = (scores >= self.low) & (scores <= self.high)
        rows = np.append(self.rows, rows[in_range])
        scores = np.append(self.scores, scores[in_range])
        if len(rows) >= self.k:
            self.low = int(np.partition(scores, -self.k)[-self.k])
            rows = rows[scores >= self.low]
            scores = scores[scores >= self.low]
        top_indices = np.lexsort((rows, -scores))[: self.k]
        self.rows, self.scores = rows[top_indices], scores[top_indices]


class SortedLists(NamedTuple):
    """An index over a shard's ``vectors``, where ``lists[d]`` holds the row indices sorted ascending by dimension d."""

    vectors: np.ndarray
    lists: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SortedLists":
        """Build the index by sorting each dimension once."""
        return cls(
            vectors,
            np.argsort(vectors.T, axis=1, kind="stable").astype(
                np.min_scalar_type(len(vectors) - 1)
            ),
        )

    def fill(
        self, anchor: np.ndarray, eligible: np.ndarray, windows: Sequence[ScoreWindow]
    ) -> int:
        """Fill each window with its top ``eligible`` rows for ``anchor`` and return the scan depth.

        The depth doubles between threshold checks, so it is at most twice the required depth.
        """
        # With an all-zero anchor every row ties, and scanning any one list covers them all.
        desc_dims = np.flatnonzero(anchor > 0)
        asc_dims = np.flatnonzero(anchor < 0 if anchor.any() else [True])
        dimensions = np.append(desc_dims, asc_dims)
        unscored = eligible.copy()
        seen = np.zeros(len(eligible), bool)
        depth, active_windows = 0, [
            window for window in windows if window.low <= window.high
        ]
        while active_windows and unscored.any():
            scan_range = slice(
                depth, min(len(unscored), max(_INITIAL_DEPTH, 2 * depth))
            )
            desc_rows = self.lists[:, ::-1][desc_dims, scan_range]
            asc_rows = self.lists[asc_dims, scan_range]
            scanned_rows = np.concatenate([desc_rows, asc_rows], dtype=np.intp)
            depth = scan_range.stop
            seen[scanned_rows] = True
            new_rows = np.flatnonzero(seen & unscored)
            unscored[new_rows] = False
            (scores,) = inner_products(
                anchor[None], self.vectors.take(new_rows, axis=0)
            )
            last_components = self.vectors[scanned_rows[:, -1], dimensions]
            threshold = int(
                inner_products(anchor[None, dimensions], last_components[None])[0, 0]
            )
            for window in active_windows:
                window.offer(new_rows, scores)
            active_windows = [
                window for window in active_windows if threshold >= window.low
            ]
        return depth
