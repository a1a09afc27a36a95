"""A flat proximity graph over one shard's unit vectors: robust pruning, greedy search and range search.

Implements the Vamana graph of Subramanya et al. (NeurIPS 2019), built in batches of doubling size as in Manohar et al.
(PPoPP 2024). A graph is stored as a matrix with one row of neighbours per node, padded with -1. All functions are
vectorized over nodes or queries.
"""

import numpy as np

from shelftalk.llm.arrays import sizes_to_offsets, concat_ranges, slice_by_size

_QUERY_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 4
_PAIR_BATCH_SIZE = 1 << 20
_PRUNE_ALPHA = 1.2
_NUM_ENTRY_POINTS = 8
_DENSE_GROUP_SAMPLE_SIZE = 64


def fit_spherical_kmeans(
    points: np.ndarray, max_clusters: int, threshold: float, iterations: int = 4
) -> np.ndarray:
    """Fit spherical k-means, with one centroid per dense group of points whose cosines are at least ``threshold``.

    During initialization, each seed excludes the points similar to it and those similar to a sample of these points.
    """
    seeds = []
    is_available = np.ones(len(points), bool)
    while len(seeds) < max_clusters and is_available.any():
        seeds.append(is_available.argmax())
        group = np.append(
            np.flatnonzero(points @ points[seeds[-1]] >= threshold)[
                :_DENSE_GROUP_SAMPLE_SIZE
            ],
            seeds[-1],
        )
        is_available &= (points @ points[group].T < threshold).all(axis=1)
        is_available[group] = False
    centroids = points[seeds]
    for _ in range(iterations):
        sums = centroids * 1e-3
        np.add.at(sums, (points @ centroids.T).argmax(axis=1), points)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def find_medoids(points: np.ndarray, threshold: float) -> np.ndarray:
    """Return the indices of the points nearest to a few cluster centroids, for use as search entry points."""
    return np.unique(
        (points @ fit_spherical_kmeans(points, _NUM_ENTRY_POINTS, threshold).T).argmax(
            axis=0
        )
    )


def pair_cosines(
    points: np.ndarray, a: np.ndarray, b: np.ndarray, batch_size: int = 4096
) -> np.ndarray:
    """Return the cosine similarity of each pair of rows ``a[i]``, ``b[i]``."""
    cosines = np.empty(len(a), points.dtype)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum(
            "ij,ij->i", points.take(a[batch], 0), points.take(b[batch], 0)
        )
    return cosines


def _query_cosines(
    points: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    return np.where(
        nodes < 0, -np.inf, (points.take(nodes, 0) @ queries[:, :, None])[:, :, 0]
    )


def _deduplicate_per_row(nodes: np.ndarray) -> np.ndarray:
    """Trim the padding to fit the longest row, and replace duplicate nodes within each row with -1."""
    nodes = np.sort(nodes, axis=1)[
        :, -np.count_nonzero(nodes >= 0, axis=1).max(initial=1) :
    ]
    nodes[:, 1:][nodes[:, 1:] == nodes[:, :-1]] = -1
    return nodes


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
) -> tuple:
    """Expand each query's nearest unexpanded nodes until its top ``beam`` nodes are all expanded.

    Returns those nodes, nearest first, and all nodes expanded during the search.
    """
    visited = np.zeros((len(queries), len(graph) + 1), bool)
    visited[:, -1] = True
    nodes = np.full((len(queries), beam), -1)
    scores = np.full((len(queries), beam), -np.inf, points.dtype)
    unexpanded = np.zeros(nodes.shape, bool)
    active = np.arange(len(queries))
    frontier = entry_points
    path = []
    while len(active):
        row_idx = np.arange(len(active))[:, None]
        frontier = _deduplicate_per_row(
            np.where(visited[active[:, None], frontier], -1, frontier)
        )
        visited[active[:, None], frontier] = True
        merged_scores = np.hstack(
            [scores[active], _query_cosines(points, queries[active], frontier)]
        )
        best = np.argsort(-merged_scores, axis=1)[:, :beam]
        nodes[active], scores[active] = (
            np.hstack([nodes[active], frontier])[row_idx, best],
            merged_scores[row_idx, best],
        )
        unexpanded[active] = np.hstack([unexpanded[active], frontier >= 0])[
            row_idx, best
        ]

        active = np.flatnonzero(unexpanded.any(axis=1))
        selected = (
            active[:, None],
            np.argsort(~unexpanded[active], axis=1, kind="stable")[
                :, :_EXPANSION_BATCH_SIZE
            ],
        )
        path.append(np.full((len(queries), selected[1].shape[1]), -1))
        path[-1][active] = expanded = np.where(
            unexpanded[selected], nodes[selected], -1
        )
        unexpanded[selected] = False
        frontier = np.hstack(
            [np.where(node[:, None] < 0, -1, graph[node]) for node in expanded.T]
        )
    return nodes, np.hstack(path)


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Select neighbours, nearest first, skipping candidates that are closer to a selected neighbour than to the node.

    A second pass fills any remaining slots, with the pruning condition relaxed by ``_PRUNE_ALPHA``.
    """
    row_idx = np.arange(len(nodes))
    candidates = _deduplicate_per_row(
        np.where(candidates == nodes[:, None], -1, candidates)
    )
    distances = 1 - _query_cosines(points, points[nodes], candidates)
    order = np.argsort(distances, axis=1)
    candidates = candidates[row_idx[:, None], order]
    distances = distances[row_idx[:, None], order]
    vectors = points.take(candidates, 0)
    pairwise_distances = 1 - vectors @ vectors.swapaxes(1, 2)
    neighbours = np.full((len(nodes), degree), -1)
    counts = np.zeros(len(nodes), int)
    is_available = candidates >= 0
    dist_to_selected = np.full(distances.shape, np.inf, distances.dtype)
    for slack in (1.0, _PRUNE_ALPHA**2):
        while (
            is_eligible := is_available
            & (slack * dist_to_selected > distances)
            & (counts < degree)[:, None]
        ).any():
            active = np.flatnonzero(is_eligible.any(axis=1))
            selected = is_eligible.argmax(axis=1)[active]
            neighbours[active, counts[active]] = candidates[active, selected]
            counts[active] += 1
            is_available[active, selected] = False
            dist_to_selected[active] = np.minimum(
                dist_to_selected[active], pairwise_distances[active, selected]
            )
    return neighbours


def edges_to_adjacency(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Convert an edge list, sorted by source, to padded adjacency lists for ``num_nodes`` nodes."""
    degrees = np.bincount(sources, minlength=num_nodes)
    graph = np.full((num_nodes, degrees.max(initial=1)), -1)
    graph[np.arange(graph.shape[1]) < degrees[:, None]] = targets
    return graph


def build_graph(
    points: np.ndarray, entry_points: np.ndarray, degree: int, beam: int
) -> np.ndarray:
    """Build the graph by batch insertion. Each row holds up to ``2 * degree`` neighbours and is pruned on overflow."""
    graph = np.full((len(points), 2 * degree), -1)
    pending = np.setdiff1d(np.arange(len(points)), entry_points)
    num_inserted = len(entry_points)
    while len(pending):
        batch, pending = np.split(pending, [min(num_inserted, _QUERY_BATCH_SIZE)])
        num_inserted += len(batch)
        _, expanded = greedy_search(
            points, graph, points[batch], np.tile(entry_points, (len(batch), 1)), beam
        )
        graph[batch, :degree] = neighbours = robust_prune(
            points, batch, expanded, degree
        )

        order = np.argsort(neighbours[neighbours >= 0], kind="stable")
        affected, sources = np.unique(
            neighbours[neighbours >= 0][order], return_inverse=True
        )
        reverse_edges = edges_to_adjacency(
            sources, batch[np.nonzero(neighbours >= 0)[0][order]], len(affected)
        )
        merged = -np.sort(-np.hstack([graph[affected], reverse_edges]), axis=1)
        graph[affected] = merged[:, : 2 * degree]
        overflow_rows = np.flatnonzero(merged[:, 2 * degree] >= 0)
        for start in range(0, len(overflow_rows), _QUERY_BATCH_SIZE):
            prune_rows = overflow_rows[start : start + _QUERY_BATCH_SIZE]
            graph[affected[prune_rows], degree:] = -1
            graph[affected[prune_rows], :degree] = robust_prune(
                points, affected[prune_rows], merged[prune_rows], degree
            )
    return graph


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam: int,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the nodes with a cosine of at least ``threshold`` to each query, a row index into ``points``.

    Greedy search finds the initial matches. A breadth-first search then follows edges in both directions for as long
    as they lead to further matches, so the number of results is unbounded.
    """
    sources, slots = np.nonzero(graph >= 0)
    edges = np.union1d(
        sources * len(graph) + graph[sources, slots],
        graph[sources, slots] * len(graph) + sources,
    )
    degrees = np.bincount(edges // len(graph), minlength=len(graph))
    neighbours = edges % len(graph)
    offsets = sizes_to_offsets(degrees)
    matches, visited = np.zeros((2, len(queries), len(graph)), bool)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        nearest, _ = greedy_search(
            points, graph, points[queries[batch]], entry_points[batch], beam
        )
        frontier = np.zeros_like(visited[batch])
        frontier[np.nonzero(nearest >= 0)[0], nearest[nearest >= 0]] = True
        while (frontier := frontier & ~visited[batch]).any():
            visited[batch] |= frontier
            query_idx, nodes = np.nonzero(frontier)
            in_range = (
                pair_cosines(points, queries[batch][query_idx], nodes) >= threshold
            )
            query_idx = query_idx[in_range]
            nodes = nodes[in_range]
            matches[batch][query_idx, nodes] = True
            for chunk in slice_by_size(degrees[nodes], _PAIR_BATCH_SIZE):
                sizes = degrees[nodes[chunk]]
                frontier[
                    np.repeat(query_idx[chunk], sizes),
                    neighbours[concat_ranges(offsets[nodes[chunk]], sizes)],
                ] = True
    return matches
