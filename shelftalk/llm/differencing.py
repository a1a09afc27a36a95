"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

from heapq import heapify, heappop, heappush

import numpy as np


def partition_balanced(sizes: list[int], num_subsets: int) -> np.ndarray:
    """Partition items into at most ``num_subsets`` subsets of nearly equal sums and return each item's subset index.

    Each item starts as its own partial partition. The two most imbalanced partitions are repeatedly merged, pairing
    the smallest subset sum of one with the largest of the other, until one remains. Empty subsets are not stored, so
    the cost of a merge depends only on the smaller side. Subset indices are zero-based.
    """
    parents = np.arange(len(sizes))
    partitions = [
        (-size, item, size, [(size, item)]) for item, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        _, partition_id, max_sum, subsets = heappop(partitions)
        _, _, other_max_sum, other_subsets = heappop(partitions)
        if len(subsets) < len(other_subsets):
            subsets, other_subsets = other_subsets, subsets
        # Each side's largest subsets pair with the other side's empty ones, so only the smallest need merging.
        overlap = range(len(subsets) + len(other_subsets) - num_subsets)
        ascending = [heappop(subsets) for _ in overlap]
        descending = [heappop(other_subsets) for _ in overlap][::-1]
        for (total, item), (other_total, other_item) in zip(
            ascending, descending, strict=True
        ):
            parents[other_item] = item
            other_subsets.append((total + other_total, item))
        for subset in other_subsets:
            heappush(subsets, subset)
        max_sum = max(max_sum, other_max_sum, max(other_subsets)[0])
        min_sum = subsets[0][0] if len(subsets) == num_subsets else 0
        heappush(partitions, (min_sum - max_sum, partition_id, max_sum, subsets))
    while (parents[parents] != parents).any():
        parents = parents[parents]
    return np.unique(parents, return_inverse=True)[1]


def pack_bins(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Pack items into bins of ``capacity`` and return each item's zero-based bin index.

    No item may exceed ``capacity``. Starts from the lower bound on the bin count and adds bins until none overflows.
    """
    num_bins = -(-int(sizes.sum()) // capacity)
    attempts = 0
    while True:
        assignments = partition_balanced(sizes.tolist(), num_bins)
        if np.bincount(assignments, sizes).max() <= capacity:
            return assignments
        attempts += 1
        num_bins += 1 + attempts * num_bins // 1000
