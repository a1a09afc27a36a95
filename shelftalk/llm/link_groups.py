"""Connected components of a near-duplicate graph, each identified by its smallest node.

Near-duplicate edges form dense clusters, which each task can contract to stars locally. That step alternates with
the large-star step of Kiveris et al. (SoCC 2014), which halves the length of the paths that still span tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk.llm.arrays import rebatch
from shelftalk.operators.joins import lookup_join
from shelftalk.workspace import Workspace


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert edges ``(src[i], dst[i])`` to star edges from each non-root node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_leaf = nodes[root] != nodes
    return nodes[is_leaf], nodes[root[is_leaf]]


def connected_components(
    edges: DataFrame, workspace: Workspace, links_per_task: int = 500_000
) -> DataFrame:
    """Map each non-root ``node`` to its component's smallest node, ``root``, given long edge columns ``a`` and ``b``.

    Each task holds at most ``links_per_task`` edges at a time. The result is materialized in ``workspace``.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(
            batches, lambda rows: np.ones(rows.num_rows, np.int64), links_per_task
        ):
            stars = to_star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())
            yield pa.record_batch(list(stars), ["node", "root"])

    edges = workspace.keep(
        edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ),
        "links",
    )
    while num_edges := edges.count():
        partition_key = F.pmod(
            F.xxhash64("node"), F.lit(math.ceil(num_edges / links_per_task))
        )
        stars = workspace.keep(
            edges.repartition(partition_key).mapInArrow(
                contract_edges, "node long, root long"
            ),
            "stars",
        )
        if _are_disjoint_stars(stars):
            return stars
        parents = stars.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        reparented = lookup_join(stars, parents, ["root"], "left").select(
            "node", F.coalesce("parent", "root").alias("root")
        )
        edges = workspace.keep(reparented.distinct(), "links")
    return edges


def _are_disjoint_stars(edges: DataFrame) -> bool:
    """Return whether every leaf node appears in exactly one edge."""
    endpoints = edges.select(
        F.stack(F.lit(2), "node", F.lit(True), "root", F.lit(False)).alias(
            "end", "is_leaf"
        )
    )
    is_shared_leaf = F.bool_or("is_leaf") & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_shared_leaf.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
