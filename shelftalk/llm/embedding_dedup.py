"""Detect near-duplicate embeddings by range search in a robust-pruned proximity graph.

Identical vectors are deduplicated into one weighted node. The nodes of each label are split into overlapping shards,
a graph is built per shard, and each node's adjacency lists are merged across shards. Every node then searches its
shards starting from their medoids, and candidates are verified in double precision. Each task counts the edges it
finds and emits only a spanning forest, so a large cluster of near-duplicates is never materialized as a table of pairs.

Recall is audited by comparing a sample of nodes with all other nodes. If it is too low, the search is retried with more
overlap and a wider beam. If that also fails, an exact pass compares all nodes of each label, block by block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.llm.arrays import sizes_to_offsets
from shelftalk.llm.cluster_shards import (
    dense_group_threshold,
    assign_overlapping_shards,
    normalize_vectors,
    assign_shards_by_scope,
)
from shelftalk.llm.frames import column
from shelftalk.llm.link_groups import connected_components, to_star_edges
from shelftalk.llm.proximity_graph import (
    edges_to_adjacency,
    build_graph,
    find_medoids,
    pair_cosines,
    range_search,
)
from shelftalk.operators.joins import lookup_join
from shelftalk.workspace import Workspace, materialize

_AUDIT_BATCH_SIZE = 1024


@dataclass(frozen=True)
class GraphSettings:
    """Parameters for sharding, graph construction, search and the recall audit.

    ``exact`` skips the approximate search and runs the exact pass, which finds every edge but is quadratic in the
    number of nodes per label.
    """

    shard_rows: int = 2048
    overlap: int = 2
    degree: int = 16
    beam: int = 32
    audit_rows: int = 2048
    least_recall: float = 0.9
    exact: bool = False


def embedding_groups(
    vectors_df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
    *,
    threshold: float = 0.98,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Group near-duplicate vectors into connected components.

    Two vectors are linked if they share a ``label`` and their cosine similarity is at least ``threshold``. If
    ``label`` is None, all vectors are treated as having the same label.

    Returns one row per input row: ``key``; ``n_links``, the number of other rows linked to it; ``component_id``, the
    smallest key in its component; ``kept``, whether it has that key; and the run's ``audited_recall``, which is 1 if
    the audit sample has no edges and is never below ``settings.least_recall``. There are no false positives, and
    identical vectors, including duplicate rows, are always linked.

    A row has no links if its label is null, or its vector is null, zero, or has a null or non-finite element. Vectors
    of different lengths are never linked. A null key is never kept or used as a group's ID. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1; got {threshold}"
        )
    values = column(vector)
    group_key = column(label) if label else F.lit(0)
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    is_valid = group_key.isNotNull() & is_finite & F.exists(values, lambda x: x != 0)
    content_hash = F.struct(
        *(
            F.xxhash64(F.lit(half), group_key, values).alias(half)
            for half in ("high", "low")
        )
    )
    rows = vectors_df.select(
        column(key),
        F.when(is_valid, content_hash),
        F.xxhash64(group_key, F.size(values)),
        values,
    )
    rows = rows.toDF("key", "content", "scope", "vector")

    with Workspace(vectors_df.sparkSession) as workspace:
        nodes_df = workspace.keep(_deduplicate_vectors(rows), "nodes")
        edges_df, recall = _find_audited_edges(nodes_df, threshold, settings, workspace)
        components_df = _outcomes(nodes_df, edges_df, workspace)
        component_id = F.coalesce("component_id", "key")
        result_df = lookup_join(
            rows.select("key", "content"), components_df, ["content"], "left"
        ).select(
            "key",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.coalesce(component_id == F.col("key"), F.lit(False)).alias("kept"),
            F.lit(recall).alias("audited_recall"),
        )
        return materialize(result_df, "embedding-groups").withColumnRenamed("key", key)


def _find_audited_edges(
    nodes_df: DataFrame, threshold: float, settings: GraphSettings, workspace: Workspace
) -> tuple:
    """Return the :func:`_find_edges_by_tile` output and recall of the first search that passes the audit."""
    if not settings.exact:
        truth = workspace.keep(
            _count_true_edges(nodes_df, threshold, settings.audit_rows), "audit"
        )
        for attempt in (
            settings,
            replace(settings, overlap=2 * settings.overlap, beam=2 * settings.beam),
        ):
            members_df = assign_overlapping_shards(
                nodes_df, threshold, attempt.shard_rows, attempt.overlap, workspace
            )
            index_df = workspace.keep(
                _merge_shard_graphs(members_df, threshold, attempt), "graph"
            )
            find_candidates = partial(
                _candidates, threshold=threshold, beam=attempt.beam
            )
            edges_df = workspace.keep(
                _find_edges_by_tile(
                    nodes_df.join(index_df, "node"), find_candidates, threshold
                ),
                "found",
            )
            if (recall := _recall(truth, edges_df)) >= settings.least_recall:
                return edges_df, recall
    assignments = F.array(F.struct("shard", "part", "parts")).alias("places")
    sharded_df = nodes_df.join(
        assign_shards_by_scope(nodes_df, settings.shard_rows).select(
            "node", assignments
        ),
        "node",
    )
    return (
        workspace.keep(
            _find_edges_by_tile(
                sharded_df,
                partial(_find_candidate_pairs, threshold=threshold),
                threshold,
            ),
            "found",
        ),
        1.0,
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct vector and label, with its smallest key and its row count as ``copies``."""
    first_values = (F.first(name).alias(name) for name in ("scope", "vector"))
    grouped = rows.dropna(subset="content").groupBy("content")
    deduplicated_df = grouped.agg(
        F.min("key").alias("key"), F.count("*").alias("copies"), *first_values
    )
    return deduplicated_df.withColumn("node", F.monotonically_increasing_id())


def _merge_shard_graphs(
    members_df: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return each ``node`` with its shard assignments (``places``) and the union of its ``neighbours`` across them."""

    def build_partition_graph(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("node")
        points = normalize_vectors(partition["vector"]).astype(np.float32)
        node_ids = partition["node"].to_numpy()
        graph = build_graph(
            points,
            find_medoids(points, dense_group_threshold(threshold)),
            settings.degree,
            settings.beam,
        )
        neighbours = pa.ListArray.from_arrays(
            sizes_to_offsets((graph >= 0).sum(axis=1)), node_ids[graph[graph >= 0]]
        )
        return partition.select(["node", "shard", "part", "parts"]).append_column(
            "neighbours", neighbours
        )

    schema = "node long, shard long, part long, parts long, neighbours array<long>"
    adjacency_df = members_df.groupBy("shard", "part").applyInArrow(
        build_partition_graph, schema
    )
    return adjacency_df.groupBy("node").agg(
        F.collect_list(F.struct("shard", "part", "parts")).alias("places"),
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
    )


def _find_edges_by_tile(
    index_df: DataFrame,
    find_candidates: Callable[[pa.Table, np.ndarray], tuple],
    threshold: float,
) -> DataFrame:
    """Return, per tile, each linked ``node``, its edge count (``links``) and the ``root`` of its spanning tree.

    A tile is a pair of partitions of one shard, processed as a unit. ``find_candidates`` searches each partition with
    its own nodes as queries, and with the nodes of every later partition of the shard.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("part", "ascending"), ("node", "ascending")])
        exact = normalize_vectors(tile["vector"])
        node_ids = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        has_both_sides = (
            tile["part"][0] == tile["host"][0] and tile["part"][-1] == tile["guest"][0]
        )
        src, dst = (
            find_candidates(tile, exact) if has_both_sides else np.empty((2, 0), int)
        )
        is_match = pair_cosines(exact, src, dst) >= threshold
        src, dst = src[is_match], dst[is_match]
        edge_counts = (
            np.bincount(src, copies[dst], len(node_ids))
            + np.bincount(dst, copies[src], len(node_ids))
        ).astype(np.int64)
        leaves, roots = to_star_edges(src, dst)
        root_ids = node_ids.copy()
        root_ids[leaves] = node_ids[roots]
        return pa.table(
            {"node": node_ids, "links": edge_counts, "root": root_ids}
        ).filter(pa.array(edge_counts > 0))

    other_partition = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    all_shards = F.col("places.shard").alias("shards")
    tiles_df = (
        index_df.select("*", all_shards, F.inline("places"))
        .drop("places", "content", "key", "scope")
        .withColumn("other", other_partition)
        .withColumns(
            {"host": F.least("part", "other"), "guest": F.greatest("part", "other")}
        )
    )
    return tiles_df.groupBy("shard", "host", "guest").applyInArrow(
        search_tile, "node long, links long, root long"
    )


def _find_candidate_pairs(
    tile: pa.Table, exact: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return every candidate row pair in a tile exactly once, using a brute-force matrix multiplication."""
    num_hosts = tile.filter(pc.field("part") == pc.field("host")).num_rows
    is_candidate = (
        exact[num_hosts % len(exact) :] @ exact[:num_hosts].T >= threshold - 1e-9
    )
    query_idx, host_idx = np.nonzero(
        np.tril(is_candidate, -1) if num_hosts == len(exact) else is_candidate
    )
    return query_idx + num_hosts % len(exact), host_idx


def _candidates(
    tile: pa.Table, exact: np.ndarray, threshold: float, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row pairs found by range search in a tile, excluding pairs that share an earlier shard."""
    hosts = tile.filter(pc.field("part") == pc.field("host"))
    points = exact.astype(np.float32)
    num_hosts = hosts.num_rows
    adjacency = hosts["neighbours"].combine_chunks()
    targets = pc.index_in(adjacency.flatten(), hosts["node"]).fill_null(-1).to_numpy()
    graph = edges_to_adjacency(
        adjacency.value_parent_indices().to_numpy()[targets >= 0],
        targets[targets >= 0],
        num_hosts,
    )
    queries = np.arange(num_hosts % len(points), len(points))
    entry_points = np.tile(
        find_medoids(points[:num_hosts], dense_group_threshold(threshold)),
        (len(queries), 1),
    )
    if num_hosts == len(points):
        entry_points = np.column_stack([entry_points, queries])
    # Relax the threshold slightly to absorb rounding error and let the search traverse a cluster's boundary nodes.
    is_candidate = range_search(
        points,
        graph,
        queries,
        entry_points,
        beam,
        threshold - (1 - threshold) / 4 - 1e-5,
    )
    if num_hosts == len(points):
        is_candidate = np.tril(is_candidate | is_candidate.T, -1)

    shards = tile["shards"].combine_chunks()
    row_idx = shards.value_parent_indices().to_numpy()
    shard_ids = shards.flatten().to_numpy()
    for earlier_shard in np.unique(shard_ids[shard_ids < tile["shard"][0].as_py()]):
        shared_rows = row_idx[shard_ids == earlier_shard]
        is_candidate[
            np.ix_(
                shared_rows[shared_rows >= queries[0]] - queries[0],
                shared_rows[shared_rows < num_hosts],
            )
        ] = False
    query_idx, host_idx = np.nonzero(is_candidate)
    return queries[query_idx], host_idx


def _count_true_edges(
    nodes_df: DataFrame, threshold: float, audit_rows: int
) -> DataFrame:
    """Compare up to ``audit_rows`` sampled nodes with all other nodes and count their edges as ``true_links``."""
    columns = ["node", "scope", "copies", "vector"]
    sample = nodes_df.orderBy("content").limit(audit_rows).select(columns).toArrow()
    node_ids = sample["node"].to_numpy()
    scopes = sample["scope"].to_numpy()

    def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_counts = np.zeros(len(node_ids), np.int64)
        for batch in batches:
            for scope in np.intersect1d(scopes, batch["scope"].to_numpy()):
                sample_idx = np.flatnonzero(scopes == scope)
                scope_rows = batch.filter(pc.equal(batch["scope"], scope))
                queries = normalize_vectors(sample["vector"].take(sample_idx))
                for start in range(0, scope_rows.num_rows, _AUDIT_BATCH_SIZE):
                    block = scope_rows.slice(start, _AUDIT_BATCH_SIZE)
                    is_match = (
                        queries @ normalize_vectors(block["vector"]).T >= threshold
                    )
                    is_match &= node_ids[sample_idx, None] != block["node"].to_numpy()
                    edge_counts[sample_idx] += is_match @ block["copies"].to_numpy()
        yield pa.record_batch(
            {"node": node_ids[edge_counts > 0], "links": edge_counts[edge_counts > 0]}
        )

    counts_df = nodes_df.select(columns).mapInArrow(
        count_edges, "node long, links long"
    )
    return counts_df.groupBy("node").agg(F.sum("links").alias("true_links"))


def _sum_edge_counts(found: DataFrame) -> DataFrame:
    return found.groupBy("node").agg(F.sum("links").alias("links"))


def _edge_count_or_zero() -> Column:
    return F.coalesce("links", F.lit(0))


def _recall(truth: DataFrame, found: DataFrame) -> float:
    """Return edge recall macro-averaged over the audited nodes, so one large cluster cannot mask misses elsewhere."""
    recall_df = truth.join(_sum_edge_counts(found), "node", "left").agg(
        F.avg(_edge_count_or_zero() / F.col("true_links"))
    )
    recall = recall_df.first()[0]
    return 1.0 if recall is None else recall


def _outcomes(nodes_df: DataFrame, found: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``content`` hash."""
    roots_df = connected_components(
        found.select("node", "root").toDF("a", "b"), workspace
    )
    linked_df = (
        nodes_df.drop("vector")
        .join(roots_df, "node", "left")
        .join(_sum_edge_counts(found), "node", "left")
    )
    linked_df = workspace.keep(
        linked_df.withColumn("root", F.coalesce("root", "node")), "linked"
    )
    component_ids_df = linked_df.groupBy("root").agg(F.min("key").alias("component_id"))
    n_links = _edge_count_or_zero() + F.col("copies") - 1
    return lookup_join(linked_df, component_ids_df, ["root"]).select(
        "content", n_links.alias("n_links"), "component_id"
    )
