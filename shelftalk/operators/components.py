"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.operators.joins import lookup_join
from shelftalk.workspace import Workspace


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbors under a pseudo-random ordering."""

    def priority(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("draw"),
            F.col(node_col).alias("node"),
        )

    directed_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_priority = F.min(F.least(priority("node"), priority("neighbour")))
    return directed_edges.groupBy("node").agg(min_priority["node"].alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each endpoint with its label, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, labels.toDF(endpoint, f"label_{endpoint}"), [endpoint]
        )
    endpoints = F.least("label_a", "label_b").alias("a"), F.greatest(
        "label_a", "label_b"
    ).alias("b")
    return edges.select(*endpoints).filter(F.col("a") != F.col("b")).distinct()


def connected_components(
    edges: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Return each ``node`` and its component ``label``, given undirected edges between columns ``a`` and ``b``.

    A label is one of the component's nodes. Every iteration shrinks the graph by a constant factor, even for
    a long chain or a large star, and is materialized in the workspace to keep query plans from growing.
    """
    workspace = workspace or Workspace(edges.sparkSession)
    edges = workspace.keep(edges.select("a", "b"), "edges")
    levels = []
    for seed in count():
        levels.append(workspace.keep(_choose_labels(edges, seed), "labels"))
        edges = workspace.keep(_contract_edges(edges, levels[-1]), "edges")
        if edges.isEmpty():
            break

    components = levels.pop()
    for labels in reversed(levels):
        joined = lookup_join(
            labels, components.toDF("label", "component"), ["label"], "left"
        )
        components = joined.select(
            "node", F.coalesce("component", "label").alias("label")
        )
    return components
