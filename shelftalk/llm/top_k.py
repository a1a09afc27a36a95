"""Exact top-k inner product search, using a ball tree per shard and a pruning threshold shared across shards.

Vectors are clustered into cells of similar direction and magnitude. Each cell is split randomly into shards of bounded
size, so duplicate vectors cannot cause task skew. Each shard's tree is built once. A query searches its most promising
shard first, then the others in rounds of increasing size. Its current k-th score (the ``floor`` column) is a lower
bound on the result: the query is routed only to shards whose cell could reach that score, and those shards prune
against it from the start of the tree search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk.llm.arrays import sizes_to_offsets, rebatch
from shelftalk.llm.ball_tree import BallTree, upper_bounds
from shelftalk.llm.exact_scores import (
    SCORE_SCHEMA,
    read_exact,
    score_columns,
    select_valid_vectors,
    to_integer_matrix,
)
from shelftalk.llm.shard_index import ShardIndexes, plan_search_rounds
from shelftalk.operators.groups import first_per_key, top_per_key
from shelftalk.operators.partitions import union_all
from shelftalk.workspace import Workspace, materialize

_HITS_SCHEMA = f"query_id long, key long, {SCORE_SCHEMA}"
_MAX_CELLS = 1024
_SAMPLES_PER_CELL = 16
_PAIR_BATCH_SIZE = 1 << 17
# Values used only for cell selection are clipped to this magnitude so that squaring them cannot overflow.
_MAX_COORDINATE = 1e100


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    *,
    skip_own: bool = True,
    shard_rows: int = 16_384,
    block_queries: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank`` (1-based), ``key`` and ``score``.

    Both inputs need an integer ``key`` and an integer-valued ``vector`` (see ``exact_scores.quantize``); other columns
    are ignored. Ties go to the smaller key, and ``skip_own`` excludes rows with the same key as the query. Ranks are
    exact at any magnitude; a score that overflows a long is returned as null.

    Rows with a null key, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Duplicate rows in ``vectors`` are ranked separately, while queries are deduplicated by key, keeping
    the smallest vector. The result is empty if either input is empty. Cells are fitted on a sample of at most 16,384
    vectors; they affect how much is searched, but never the result.
    """
    if min(k, shard_rows, block_queries) < 1:
        raise ValueError("k and the sizes of shards and blocks must be positive")
    valid_vectors = select_valid_vectors(vectors, key, vector)
    count, dim = valid_vectors.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    out_cols = ["query_id", "rank", key, "score"]
    if not count:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, key long, score long"
        ).toDF(*out_cols)

    def build_tree(shard: pa.Table) -> BallTree:
        shard = shard.sort_by("key")
        return BallTree.build(
            to_integer_matrix(shard["vector"], dim), shard["key"].to_numpy()
        )

    def search_tree(tree: dict, block: pa.Table) -> pa.Table:
        ids = block["key"].to_numpy()
        query_matrix = to_integer_matrix(block["vector"], dim)
        query_idx, keys, scores = BallTree(**tree).search(
            query_matrix, ids if skip_own else None, _read_min_scores(block), k
        )
        return pa.table(
            {"query_id": ids[query_idx], "key": keys} | score_columns(scores)
        )

    with Workspace(vectors.sparkSession) as workspace:
        cells, sharded_vectors = _partition_into_cells(
            valid_vectors, count, dim, shard_rows, workspace
        )
        trees = ShardIndexes(sharded_vectors, build_tree, workspace)
        unique_queries = first_per_key(
            select_valid_vectors(queries, key, vector), ["key"], ["vector"]
        )
        unique_queries = workspace.keep(cells.with_homes(unique_queries, k), "queries")
        prev_hits, round_queries = [], unique_queries.withColumn(
            "floor", F.lit(None).cast("binary")
        )
        for offsets in plan_search_rounds(cells.shards):
            hits = union_all(
                [
                    *prev_hits,
                    trees.visit(
                        cells.visitors(round_queries, offsets),
                        search_tree,
                        _HITS_SCHEMA,
                        block_queries,
                    ),
                ]
            )
            persist = materialize if offsets.stop == cells.shards else workspace.keep
            top_hits = persist(
                top_per_key(hits, ["query_id"], [F.desc("exact"), "key"], k), "hits"
            )
            min_scores = (
                top_hits.filter(F.col("place") == k)
                .select("query_id", "exact")
                .toDF("key", "floor")
            )
            prev_hits, round_queries = [top_hits.drop("place")], unique_queries.join(
                min_scores, "key", "left"
            )
    return top_hits.select("query_id", "place", "key", "score").toDF(*out_cols)


def _read_min_scores(queries: pa.Table | pa.RecordBatch) -> list[int | None]:
    return [encoded and read_exact(encoded) for encoded in queries["floor"].to_pylist()]


def _min_score_to_double(min_score: int | None) -> float:
    """Convert a minimum score to a double, lowering out-of-range values so that it remains a lower bound."""
    return (
        -math.inf
        if min_score is None or min_score < -_MAX_COORDINATE
        else float(min(min_score, _MAX_COORDINATE))
    )


def _to_float_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return to_integer_matrix(vectors, dim).astype(float)


def _rebatch_by_pair_count(
    batches: Iterator[pa.RecordBatch], pairs_per_row: int
) -> Iterator[pa.RecordBatch]:
    return rebatch(
        batches, lambda batch: np.full(batch.num_rows, pairs_per_row), _PAIR_BATCH_SIZE
    )


@dataclass(frozen=True)
class _Cells:
    """Bounding balls of the vector clusters.

    Cell ``i`` holds ``sizes[i]`` vectors in the shards ``range(first_shards[i], first_shards[i + 1])``.
    """

    centres: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    first_shards: np.ndarray

    @property
    def shards(self) -> int:
        return int(self.first_shards[-1])

    def with_homes(self, queries: DataFrame, k: int) -> DataFrame:
        """Add each query's starting shard as ``home``, from the best cell large enough to yield a k-th score."""
        eligible_cells = np.flatnonzero(self.sizes >= min(k + 1, self.sizes.max()))

        @F.arrow_udf("long")
        def assign_home_shard(vectors: pa.Array, key_hashes: pa.Array) -> pa.Array:
            query_matrix = _to_float_matrix(vectors, self.centres.shape[1]).clip(
                -_MAX_COORDINATE, _MAX_COORDINATE
            )
            best_cells = eligible_cells[
                (query_matrix @ self.centres[eligible_cells].T).argmax(axis=1)
            ]
            return pa.array(
                self.first_shards[best_cells]
                + key_hashes.to_numpy() % np.diff(self.first_shards)[best_cells]
            )

        return queries.withColumn("home", assign_home_shard("vector", F.hash("key")))

    def visitors(self, queries: DataFrame, offsets: range) -> DataFrame:
        """Return a row per query and ``shard`` at ``offsets`` from its ``home``, if its cell could reach ``floor``."""

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _rebatch_by_pair_count(
                batches, len(offsets) + len(self.centres)
            ):
                shards = (
                    batch["home"].to_numpy()[:, None] + np.array(offsets)
                ) % self.shards
                bounds = upper_bounds(
                    _to_float_matrix(batch["vector"], self.centres.shape[1]),
                    self.centres,
                    self.radii,
                )
                cell_mask = bounds >= [
                    [_min_score_to_double(min_score)]
                    for min_score in _read_min_scores(batch)
                ]
                cell_ids = np.searchsorted(self.first_shards, shards, "right") - 1
                shard_mask = np.take_along_axis(cell_mask, cell_ids, axis=1)
                yield batch.take(np.nonzero(shard_mask)[0]).append_column(
                    "shard", pa.array(shards[shard_mask])
                )

        return queries.mapInArrow(
            route_queries, queries.withColumn("shard", F.col("home")).schema
        )


def _nearest_centroid(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        (centres**2).sum(axis=1)
        - 2 * points.clip(-_MAX_COORDINATE, _MAX_COORDINATE) @ centres.T
    ).argmin(axis=1)


def _fit_centroids(
    points: np.ndarray, max_clusters: int, num_iterations: int = 3
) -> np.ndarray:
    """Run k-means with farthest-first initialization, so that no cluster is missed."""
    points, seed_indices, sq_distances = (
        points.clip(-_MAX_COORDINATE, _MAX_COORDINATE),
        [],
        np.full(len(points), np.inf),
    )
    while len(seed_indices) < max_clusters and sq_distances.max() > 0:
        seed_indices.append(sq_distances.argmax())
        sq_distances = np.minimum(
            sq_distances, ((points - points[seed_indices[-1]]) ** 2).sum(axis=1)
        )
    centres = points[seed_indices]
    for _ in range(num_iterations):
        _, cell_ids, sizes = np.unique(
            _nearest_centroid(points, centres), return_inverse=True, return_counts=True
        )
        centres = (
            np.add.reduceat(points[np.argsort(cell_ids)], sizes_to_offsets(sizes)[:-1])
            / sizes[:, None]
        )
    return centres


def _partition_into_cells(
    valid_vectors: DataFrame,
    count: int,
    dim: int,
    shard_rows: int,
    workspace: Workspace,
) -> tuple[_Cells, DataFrame]:
    """Cluster the vectors and return the cells, along with the vectors and their assigned ``shard``."""
    max_cells = min(2 * math.ceil(count / shard_rows) - 1, _MAX_CELLS)
    salted = valid_vectors.withColumn(
        "draw", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(count))
    )
    sample_rows = max_cells * _SAMPLES_PER_CELL
    sample = (
        salted.filter(F.col("draw") < 4 * sample_rows)
        .orderBy("draw")
        .limit(sample_rows)
        .toArrow()
    )
    centres = _fit_centroids(_to_float_matrix(sample["vector"], dim), max_cells)

    @F.arrow_udf("cell int, distance double")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        points = _to_float_matrix(vectors, dim)
        cell_ids = _nearest_centroid(points, centres).astype(np.int32)
        with np.errstate(over="ignore"):
            distances = np.linalg.norm(points - centres[cell_ids], axis=1)
        return pa.StructArray.from_arrays([cell_ids, distances], ["cell", "distance"])

    # Materialize the nondeterministic salt ("draw") so that shard assignment is stable across task retries.
    assigned = workspace.keep(
        salted.withColumn("at", assign_cell("vector")).select(*salted.columns, "at.*"),
        "vectors",
    )
    sizes = np.zeros(len(centres), np.int64)
    radii = np.zeros(len(centres))
    for cell, size, radius in (
        assigned.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    first_shards = sizes_to_offsets(-(-sizes // shard_rows))
    start, stop = (F.lit(first_shards)[F.col("cell") + offset] for offset in (0, 1))
    shard = (start + F.col("draw") % (stop - start)).alias("shard")
    return _Cells(centres, radii, sizes, first_shards), assigned.select(
        "key", "vector", shard
    )
