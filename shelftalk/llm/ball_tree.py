"""Exact maximum inner-product search in one shard, by branch and bound on a ball tree (Ram and Gray, KDD 2012)."""

import math
from collections.abc import Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

from shelftalk.llm.exact_scores import inner_products

_INT64_MAX = np.iinfo(np.int64).max
# Bounds are widened by this relative tolerance so that floating-point rounding never makes them too tight.
_ROUNDING_TOLERANCE = 1e-9


def upper_bounds(
    queries: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the inner product for each (query, ball) pair, or infinity on float64 overflow."""
    with np.errstate(over="ignore", invalid="ignore"):
        padded_radii = radii + _ROUNDING_TOLERANCE * (
            radii + np.linalg.norm(centres, axis=1)
        )
        bounds = queries @ centres.T + np.outer(
            np.linalg.norm(queries, axis=1), padded_radii
        )
    return np.where(np.isfinite(bounds), bounds, np.inf)


def _bounding_ball(points: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Return a bounding ball's centre and radius, and the point order along the axis between two distant pivots."""
    with np.errstate(over="ignore", invalid="ignore"):
        centred = points - (centre := points.mean(axis=0))
        squared_norms = np.einsum("ij,ij->i", centred, centred)
        pivot_dots = centred @ centred[squared_norms.argmax()]
        projections = (
            pivot_dots - centred @ centred[(squared_norms - 2 * pivot_dots).argmax()]
        )
    return centre, np.sqrt(squared_norms.max()), projections.argsort()


class _TopKBuffer:
    """Tracks each query's top-k rows by descending score, and the minimum score a candidate needs (``bar``).

    Scores are stored as int64, or as Python ints if ``max_abs_score`` or a minimum score could overflow it.
    """

    def __init__(self, min_scores: Sequence[int | None], k: int, max_abs_score: float):
        fits_int64 = (
            max([max_abs_score, *(abs(score) for score in min_scores if score)])
            < _INT64_MAX / 2
        )
        self.kind, self.no_score = (
            (np.int64, -_INT64_MAX) if fits_int64 else (object, -math.inf)
        )
        self.scores = np.full((len(min_scores), k), self.no_score, self.kind)
        self.rows = np.full((len(min_scores), k), _INT64_MAX)
        self.bar = np.array(
            [self.no_score + 1 if score is None else score for score in min_scores],
            self.kind,
        )

    def offer(
        self, query_indices: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a leaf's score matrix, which has one row per query, into the top-k results."""
        k = self.scores.shape[1]
        is_candidate = scores >= self.bar[query_indices, None]
        over_limit = np.flatnonzero(is_candidate.sum(axis=1) > k)
        if len(over_limit):
            is_candidate[over_limit] = (
                scores[over_limit]
                >= np.partition(scores[over_limit], -k, axis=1)[:, -k, None]
            )
        query_pos, row_pos = np.nonzero(is_candidate)
        updated = query_indices[np.unique(query_pos)]
        all_queries = np.concatenate([np.repeat(updated, k), query_indices[query_pos]])
        all_scores = np.concatenate(
            [self.scores[updated].ravel(), scores[query_pos, row_pos]]
        )
        all_rows = np.concatenate([self.rows[updated].ravel(), rows[row_pos]])
        order = np.lexsort((all_rows, -all_scores, all_queries))
        top_k = order[
            np.searchsorted(all_queries[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.rows[updated] = all_scores[top_k], all_rows[top_k]
        self.bar[updated] = np.maximum(self.bar[updated], self.scores[updated, -1])


class BallTree(NamedTuple):
    """A ball tree over a shard's vectors. Node 0 is the root, and node ``i`` has children ``2i + 1`` and ``2i + 2``.

    The leaves are the second half of the nodes and hold evenly sized, contiguous slices of the rows in ``order``.
    """

    vectors: np.ndarray
    keys: np.ndarray
    order: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    leaf_ends: np.ndarray

    @classmethod
    def build(
        cls, vectors: np.ndarray, keys: np.ndarray, leaf_rows: int = 256
    ) -> "BallTree":
        """Build the tree by halving nodes until no leaf has more than ``leaf_rows`` rows. ``keys`` must be sorted."""
        points, node_rows, centres, radii = (
            vectors.astype(float),
            [np.arange(len(vectors))],
            [],
            [],
        )
        num_leaves = 1 << (math.ceil(len(vectors) / max(2, leaf_rows)) - 1).bit_length()
        for node in range(2 * num_leaves - 1):
            centre, radius, order = _bounding_ball(points[node_rows[node]])
            centres.append(centre)
            radii.append(radius)
            if node < num_leaves - 1:
                node_rows += np.array_split(node_rows[node][order], 2)
        leaf_ends = np.cumsum([len(rows) for rows in node_rows[-num_leaves:]])
        return cls(
            vectors,
            keys,
            np.concatenate(node_rows[-num_leaves:]),
            np.array(centres),
            np.array(radii),
            leaf_ends,
        )

    def search(
        self,
        queries: np.ndarray,
        query_keys: np.ndarray | None,
        min_scores: Sequence[int | None],
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` matches that meet its optional minimum score, as (query indices, keys, scores).

        Ties are broken by the smaller key, and vectors with the query's own key are excluded. Nodes are visited in
        descending order of upper bound, and a query is pruned at any node that cannot contain a result for it.
        """
        float_queries = queries.astype(float)
        leaves = np.split(self.order, self.leaf_ends[:-1])
        root_bounds = upper_bounds(
            np.vstack([float_queries, -float_queries]), self.centres[:1], self.radii[:1]
        )[:, 0]
        top_k = _TopKBuffer(min_scores, k, float(root_bounds.max(initial=0)))
        heap = [(-np.inf, 0, np.arange(len(queries)), root_bounds[: len(queries)])]
        while heap:
            _, node, active, bounds = heappop(heap)
            active = active[bounds >= top_k.bar[active]]
            if not len(active):
                continue
            if node < len(leaves) - 1:
                children = [2 * node + 1, 2 * node + 2]
                child_bounds = upper_bounds(
                    float_queries[active], self.centres[children], self.radii[children]
                )
                for child, bounds in zip(children, child_bounds.T, strict=True):
                    heappush(heap, (-bounds.max(), child, active, bounds))
            else:
                rows = leaves[node - len(leaves) + 1]
                scores = inner_products(queries[active], self.vectors[rows]).astype(
                    top_k.kind, copy=False
                )
                if query_keys is not None:
                    scores[query_keys[active, None] == self.keys[rows]] = top_k.no_score
                top_k.offer(active, rows, scores)
        has_result = top_k.scores != top_k.no_score
        return (
            np.nonzero(has_result)[0],
            self.keys[top_k.rows[has_result]],
            top_k.scores[has_result],
        )
