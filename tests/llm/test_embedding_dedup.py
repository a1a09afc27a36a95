import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelftalk.llm import embedding_dedup, jobs
from shelftalk.llm.cluster_shards import assign_overlapping_shards
from shelftalk.llm.embedding_dedup import GraphSettings, embedding_groups
from shelftalk.llm.proximity_graph import robust_prune
from shelftalk.workspace import Workspace
from tests.llm.corpus import (
    read_input_rows,
    to_sorted_tuples,
    find_connected_components,
)

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def true_links(vectors, labels):
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )


def test_robust_prune_drops_occluded_neighbour():
    angles = np.array([0, 0.1, 0.2, -0.3])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    assert robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 1, 0, -1]]), 3
    ).tolist() == [[1, 3, -1]]


def test_recall_with_near_threshold_pairs_and_cluster_larger_than_shard(spark):
    rng = np.random.default_rng(0)
    originals = rng.normal(size=(1200, 64))
    near_duplicates = originals[:400] + rng.normal(size=(400, 64)) * rng.uniform(
        0.05, 0.25, (400, 1)
    )
    cluster = originals[-1] + 0.05 * rng.normal(size=(700, 64))
    vectors = np.vstack([originals, near_duplicates, cluster, originals[:30]]).astype(
        np.float32
    )
    labels = (np.arange(len(vectors)) % 400 > 380).astype(int)
    df = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        VECTORS_SCHEMA,
    )
    actual = sorted(
        embedding_groups(
            df, settings=GraphSettings(shard_rows=300, audit_rows=5000)
        ).collect()
    )

    adjacency = true_links(vectors, labels)
    degrees = adjacency.sum(axis=1)
    link_counts = np.array([row.n_links for row in actual])
    recall = (link_counts[degrees > 0] / degrees[degrees > 0]).mean()
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert (link_counts <= degrees).all() and recall >= 0.97
    assert actual[0].audited_recall == pytest.approx(recall, abs=0.01)
    assert all(roots[row.component_id] == roots[row.vec_id] for row in actual)
    assert np.mean([row.component_id == roots[row.vec_id] for row in actual]) >= 0.99


def assert_matches_brute_force(actual, vectors, labels):
    adjacency = true_links(vectors, labels)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert adjacency.any()
    assert [row[1:3] for row in sorted(actual)] == list(
        zip(adjacency.sum(axis=1), roots.values())
    )


def test_exact_search_runs_after_two_failed_audits_or_on_request(spark, monkeypatch):
    rng = np.random.default_rng(1)
    original_recall = embedding_dedup._recall
    recalls = []
    originals = rng.normal(size=(300, 64))
    vectors = np.vstack(
        [originals, originals + 0.19 * rng.normal(size=originals.shape)]
    ).astype(np.float32)
    df = spark.createDataFrame(
        [(key, vector, 0) for key, vector in enumerate(vectors.tolist())],
        VECTORS_SCHEMA,
    )
    monkeypatch.setattr(
        embedding_dedup,
        "_recall",
        lambda *args: recalls.append(original_recall(*args)) or recalls[-1],
    )
    for settings in (
        GraphSettings(shard_rows=200, degree=1, beam=1),
        GraphSettings(shard_rows=100, exact=True),
    ):
        actual = embedding_groups(df, settings=settings).collect()
        assert_matches_brute_force(actual, vectors, np.zeros(len(vectors)))
        assert (len(recalls), actual[0].audited_recall) == (2, 1) and max(recalls) < 0.9


def test_tile_count_scales_linearly_for_vectors_in_narrow_cone(spark):
    def count_tiles(n_vectors):
        vectors = 1 + 0.23 * np.random.default_rng(n_vectors).normal(
            size=(n_vectors, 64)
        )
        nodes = pa.table(
            {
                "node": np.arange(n_vectors),
                "vector": list(vectors),
                "scope": np.zeros(n_vectors, np.int64),
            }
        )
        with Workspace(spark) as workspace:
            shards_df = assign_overlapping_shards(
                spark.createDataFrame(nodes), 0.98, 500, 2, workspace
            )
            return sum(
                parts * (parts + 1) // 2
                for _, parts in shards_df.select("shard", "parts").distinct().collect()
            )

    assert count_tiles(16_000) < 5.5 * count_tiles(4_000)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    isolated = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [(key, vector, 1) for key, vector in enumerate(isolated)] + [
        (8, [1.0, 0.0], None),
        (9, [1.0, 0.0], 2),
    ]
    chain = [
        (21, [1.0, 0.0], 1),
        (21, [1.0, 0.0], 1),
        (20, [3e30, 5e29], 1),
        (None, [1.0, 0.35], 1),
    ]
    df = spark.createDataFrame(rows + chain, VECTORS_SCHEMA).withColumns(
        {"kept": F.lit("x"), "node": F.lit("x")}
    )
    expected = [(key, 0, key, True) for key in range(10)]
    expected += [
        (21, 2, 20, False),
        (21, 2, 20, False),
        (20, 3, 20, True),
        (None, 1, 20, False),
    ]
    assert to_sorted_tuples(
        row[:4] for row in embedding_groups(df).collect()
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(spark.createDataFrame([], VECTORS_SCHEMA)).collect() == []


def test_dataset_with_injected_near_duplicates_matches_brute_force(
    spark, data_root, tmp_path
):
    rows = read_input_rows(data_root, "embeddings")
    vectors, labels = (
        np.array([row[name] for row in rows + rows[:60] * 2])
        for name in ("embedding", "label")
    )
    vectors[len(rows) :] += 0.01 * np.random.default_rng(0).normal(
        size=(120, vectors.shape[1])
    )
    labels[-20:] += 1
    table = pa.table(
        {"vec_id": np.arange(len(labels)), "embedding": list(vectors), "label": labels}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert_matches_brute_force(
        jobs.embedding_duplicates(spark, str(tmp_path)).collect(), vectors, labels
    )
