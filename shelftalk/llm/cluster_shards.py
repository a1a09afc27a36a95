"""Partition vectors into overlapping shards of bounded size, so that similar vectors almost always share a shard.

An oversized shard is clustered, and each vector is assigned to its few nearest centroids. This repeats until every
shard fits, however small the angles between its vectors. Centroids are fitted on executors and joined to their vectors,
so nothing is collected to the driver. A dense group of near-duplicates cannot be separated by clustering; it stays
one shard and is hash-partitioned into parts.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.llm.arrays import to_padded_matrix
from shelftalk.llm.proximity_graph import fit_spherical_kmeans
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.partitions import union_all
from shelftalk.workspace import Workspace

_MAX_CENTROIDS = 256
_SAMPLES_PER_CENTROID = 32
# A cluster that retains at least this fraction of its parent shard is a dense group and is not split again.
_SHRINK_RATIO_THRESHOLD = 0.75


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors of equal dimension to a float64 matrix of L2-normalized rows."""
    matrix = to_padded_matrix(vectors).astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def dense_group_threshold(threshold: float) -> float:
    """Return the minimum cosine similarity of a dense group: the edge threshold, capped to allow for rounding."""
    return min(threshold, 1 - 1e-6)


def assign_overlapping_shards(
    nodes: DataFrame,
    threshold: float,
    max_shard_rows: int,
    overlap: int,
    workspace: Workspace,
) -> DataFrame:
    """Assign each ``node`` and its ``vector`` to shards within its ``scope``, up to ``overlap`` shards per split.

    Returns ``node``, ``vector``, ``shard``, the node's ``part`` and the shard's number of ``parts``. Each part
    has at most about ``max_shard_rows`` nodes.
    """
    assignments = nodes.select(
        "node",
        "vector",
        F.col("scope").alias("shard"),
        F.lit(None).cast("long").alias("before"),
    )
    has_shrunk = F.coalesce(
        F.col("count") < _SHRINK_RATIO_THRESHOLD * F.col("before"), F.lit(True)
    )
    should_split = (F.col("count") > max_shard_rows) & has_shrunk
    final_shards = []
    while True:
        shard_sizes = workspace.keep(
            assignments.groupBy("shard", "before").count(), "sizes"
        )
        with_sizes = lookup_join(assignments.drop("before"), shard_sizes, ["shard"])
        final_shards.append(with_sizes.filter(~should_split))
        if shard_sizes.filter(should_split).isEmpty():
            return _split_into_parts(union_all(final_shards), max_shard_rows)
        assignments = workspace.keep(
            _split_shards(
                with_sizes.filter(should_split), threshold, max_shard_rows, overlap
            ),
            "shards",
        )


def assign_shards_by_scope(nodes: DataFrame, max_shard_rows: int) -> DataFrame:
    """Like :func:`assign_overlapping_shards`, but with one shard per scope, so no pair in a scope is separated."""
    assignments = nodes.select("node", "vector", F.col("scope").alias("shard"))
    return _split_into_parts(
        lookup_join(assignments, assignments.groupBy("shard").count(), ["shard"]),
        max_shard_rows,
    )


def _split_into_parts(with_sizes: DataFrame, max_shard_rows: int) -> DataFrame:
    num_parts = F.ceil(F.col("count") / max_shard_rows)
    return with_sizes.select(
        "node",
        "vector",
        "shard",
        _hash_bucket(num_parts).alias("part"),
        num_parts.alias("parts"),
    )


def _hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("shard", "node"), num_buckets)


def _split_shards(
    members: DataFrame, threshold: float, max_shard_rows: int, overlap: int
) -> DataFrame:
    """Split each shard into clusters. The parent shard's size is read from ``count`` and returned as ``before``."""
    passthrough_columns = ["node", "vector", "shard", "count"]

    def fit_centroids(key: tuple, sample: pa.Table) -> pa.Table:
        points = normalize_vectors(sample.sort_by("order")["vector"])
        centroids = fit_spherical_kmeans(
            points, sample["wanted"][0].as_py(), dense_group_threshold(threshold)
        )
        return pa.table(
            {
                "shard": [key[0]],
                "count": sample["count"][:1],
                "centres": [centroids.tobytes()],
            }
        )

    def assign_block(block: pa.Table, centroid_table: pa.Table) -> pa.Table:
        points = normalize_vectors(block["vector"])
        centroids = np.frombuffer(centroid_table["centres"][0].as_py()).reshape(
            -1, points.shape[1]
        )
        rows, clusters = np.concatenate(
            list(_assign_clusters(points, centroids, threshold, overlap)), axis=1
        )
        return (
            block.select(passthrough_columns)
            .take(rows)
            .append_column("cluster", [clusters])
        )

    num_centroids = F.least(
        F.ceil(2 * overlap * F.col("count") / max_shard_rows), F.lit(_MAX_CENTROIDS)
    )
    sample = members.filter(
        _hash_bucket(F.col("count")) < _SAMPLES_PER_CENTROID * num_centroids
    )
    sample = sample.withColumns({"wanted": num_centroids, "order": F.xxhash64("node")})
    centroids = sample.groupBy("shard").applyInArrow(
        fit_centroids, "shard long, count long, centres binary"
    )

    num_blocks = F.ceil(F.col("count") / (_SAMPLES_PER_CENTROID * _MAX_CENTROIDS))
    member_blocks = members.withColumn("block", _hash_bucket(num_blocks)).groupBy(
        "shard", "block"
    )
    replicated_centroids = centroids.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).groupBy("shard", "block")
    schema = members.select(
        *passthrough_columns, F.lit(None).cast("long").alias("cluster")
    ).schema.toNullable()
    clustered = member_blocks.cogroup(replicated_centroids).applyInArrow(
        assign_block, schema
    )
    child_shard = F.xxhash64("shard", "cluster").alias("shard")
    return clustered.select(
        "node", "vector", child_shard, F.col("count").alias("before")
    )


def _assign_clusters(
    points: np.ndarray, centroids: np.ndarray, threshold: float, overlap: int
) -> Iterator[tuple]:
    """Yield (rows, clusters) for the nearest centroid, then each next nearest where an edge could cross the boundary."""
    rows = np.arange(len(points))
    similarities = points @ centroids.T
    nearest, *next_nearest = np.argsort(-similarities, axis=1)[:, :overlap].T
    yield rows, nearest
    for candidate in next_nearest:
        margin = math.sqrt(2 - 2 * threshold) * np.linalg.norm(
            centroids[nearest] - centroids[candidate], axis=1
        )
        is_near_boundary = (
            similarities[rows, nearest] - similarities[rows, candidate] <= margin
        )
        yield rows[is_near_boundary], candidate[is_near_boundary]
