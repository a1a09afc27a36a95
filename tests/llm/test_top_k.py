import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelftalk.llm import ball_tree, jobs, top_k
from shelftalk.llm.ball_tree import BallTree
from shelftalk.llm.exact_scores import quantize, read_exact, score_columns
from shelftalk.llm.shard_index import ShardIndexes
from shelftalk.llm.top_k import top_inner_products
from shelftalk.operators.groups import top_per_key
from tests.llm.corpus import read_input_rows, to_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(vectors, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("spread", [2, 2**30, 2**62])
def test_ball_tree_is_exact_with_ties_and_large_scores(spread):
    vectors = np.random.default_rng(0).integers(-spread, spread, (400, 4))
    vec_ids = np.arange(400)
    actual = BallTree.build(vectors, vec_ids, leaf_rows=8).search(
        vectors[:30], vec_ids[:30], [None] * 30, 5
    )
    rows = list(enumerate(vectors.tolist()))
    expected = [
        [query_id, vec_id, score]
        for query_id, _, vec_id, score in brute_force_top_k(rows, rows[:30], 5)
    ]
    assert np.transpose(actual).tolist() == expected


def test_ball_tree_prunes_most_candidates_on_clustered_data(monkeypatch):
    rng, scored_counts = np.random.default_rng(0), []
    vectors = np.repeat(rng.integers(-1000, 1000, (32, 8)), 128, axis=0) + rng.integers(
        -5, 5, (4096, 8)
    )
    original_offer = ball_tree._TopKBuffer.offer
    monkeypatch.setattr(
        ball_tree._TopKBuffer,
        "offer",
        lambda *args: (scored_counts.append(args[3].size), original_offer(*args)),
    )
    BallTree.build(vectors, np.arange(4096), leaf_rows=16).search(
        vectors[::128], None, [None] * 32, 5
    )
    assert sum(scored_counts) < 0.35 * 32 * 4096


def test_handles_edge_cases_and_skew_across_shards_and_query_blocks(spark):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (200, 5)).tolist()))
    rows += [(vec_id, [3, 3, 3, 0, 0]) for vec_id in range(200, 300)] + [
        (300, []),
        (310, [1] * 9),
        (-10, [0] * 5),
    ]
    rows += [(341, [2**60])]
    queries = [row for row in rows if row[0] % 10 == 0]
    invalid_rows = [(None, [9] * 5), (320, None), (330, [9, None])]
    vectors_df = spark.createDataFrame(
        rows + rows[:12] + invalid_rows, VECTORS_SCHEMA
    ).withColumn("score", F.lit("x"))
    result_df = top_inner_products(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        7,
        shard_rows=40,
        block_queries=12,
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        brute_force_top_k(rows + rows[:12], queries, 7)
    )


def test_large_norm_vectors_rank_exactly_and_overflowing_scores_are_null(spark):
    vectors = [
        [1.0, 0.0],
        [5e7, 0.0],
        [0.5, 0.5],
        [1e30, 1.0],
        [1e30, 2.0],
        [-1e200, 0.0],
        [0.0, 0.0],
    ]
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    vectors_df = vectors_df.withColumn("embedding", quantize(F.col("embedding"), 64))
    rows = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in enumerate(vectors)
    ]
    expected = [
        (*hit, score if abs(score) < 2**63 else None)
        for *hit, score in brute_force_top_k(rows, rows, 3)
    ]
    assert (0, 3, 1, 64 * 64 * 50_000_000) in expected
    assert to_sorted_tuples(
        top_inner_products(vectors_df, vectors_df, 3, shard_rows=4).collect()
    ) == to_sorted_tuples(expected)


@given(st.lists(st.integers(-300, 300) | st.integers(-(2**300), 2**300)))
def test_exact_score_encoding_preserves_order_and_round_trips(scores):
    assert list(
        map(read_exact, sorted(score_columns(scores)["exact"].to_pylist()))
    ) == sorted(scores)


def test_queries_probe_few_shards_on_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(2)
    original_visit = ShardIndexes.visit
    probes = []
    points = rng.integers(-100, 100, (16, 16))[np.arange(4000) // 250] + rng.integers(
        -4, 5, (4000, 16)
    )
    monkeypatch.setattr(
        ShardIndexes,
        "visit",
        lambda *args: probes.extend(args[1].collect()) or original_visit(*args),
    )
    rows = list(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    actual = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 100 = 0"), 5, shard_rows=200
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_top_k(rows, rows[::100], 5)
    )
    assert len(probes) < 0.25 * len(rows[::100]) * len({row.shard for row in probes})


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = spark.createDataFrame([(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    assert to_sorted_tuples(
        top_inner_products(vectors_df, vectors_df, 5, shard_rows=1).collect()
    ) == [(1, 1, 2, -6), (2, 1, 1, -6)]
    assert top_inner_products(vectors_df.limit(0), vectors_df, 5).collect() == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, None, math.nan, -math.inf, 2.0**100],)], "v array<float>"
    )
    assert df.select(quantize(F.col("v"), 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        2**106,
    ]


def test_nearest_by_inner_product_job_matches_brute_force(spark, data_root):
    rows = [
        (r["vec_id"], [math.floor(64 * x) for x in r["embedding"]])
        for r in read_input_rows(data_root, "embeddings")
    ]
    expected = brute_force_top_k(rows, [row for row in rows if row[0] % 20 == 0], 20)
    assert to_sorted_tuples(
        jobs.nearest_by_inner_product(spark, str(data_root / "sf0.001")).collect()
    ) == to_sorted_tuples(expected)


def test_shared_score_thresholds_prune_most_hits_before_merge(spark, monkeypatch):
    points = np.random.default_rng(3).integers(-50, 50, (6000, 8))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(points)), "embedding": points.tolist()})
    )
    num_queries = 10
    k = 5
    num_shards = 120
    hit_counts = []

    def spy_top_per_key(hits_df, *args):
        hit_counts.append(hits_df.count())
        return top_per_key(hits_df, *args)

    monkeypatch.setattr(top_k, "top_per_key", spy_top_per_key)
    queries_df = vectors_df.filter(F.col("vec_id") < num_queries)
    result_df = top_inner_products(
        vectors_df,
        queries_df,
        k,
        skip_own=False,
        shard_rows=len(points) // num_shards,
        block_queries=4,
    )
    expected_ids = np.argsort(-points[:num_queries] @ points.T, kind="stable")[:, :k]
    assert [
        row.vec_id for row in result_df.orderBy("query_id", "rank").collect()
    ] == expected_ids.ravel().tolist()
    assert sum(hit_counts) < num_queries * k * num_shards / 4
