import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelftalk.llm.exact_scores import quantize
from shelftalk.llm.hard_negatives import mine_hard_negatives
from shelftalk.llm.sorted_lists import SortedLists, ScoreWindow
from tests.llm.corpus import to_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<long>, label string"


def brute_force_triples(rows, anchors, positives=5, negatives=10):
    def to_long_or_none(score):
        return score if abs(score) < 2**63 else None

    for anchor_id, anchor_vector, anchor_label in anchors:
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, vector)), key, label)
            for key, vector, label in rows
        ]
        ranked = sorted(
            (row for row in scored if row[1] != anchor_id),
            key=lambda row: (-row[0], row[1]),
        )
        for pos_score, pos_id, _ in [row for row in ranked if row[2] == anchor_label][
            :positives
        ]:
            candidates = [
                row
                for row in ranked
                if row[2] != anchor_label
                and 30 * pos_score <= 100 * row[0] <= 90 * pos_score
            ]
            for rank, (neg_score, neg_id, _) in enumerate(candidates[:negatives], 1):
                yield anchor_id, pos_id, rank, neg_id, to_long_or_none(
                    pos_score
                ), to_long_or_none(neg_score)


@pytest.mark.parametrize("spread", [2, 100, 2**62])
def test_sorted_lists_fill_windows_exactly_with_ties_and_large_scores(spread):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-spread, spread + 1, (300, 3))
    eligible = rng.random(300) < 0.7
    lists = SortedLists.build(vectors)
    for anchor in [*vectors[:40], 0 * vectors[0]]:
        scores = [
            sum(a * b for a, b in zip(anchor.tolist(), vector))
            for vector in vectors.tolist()
        ]
        bounds = [
            (-math.inf, math.inf),
            (0, 0),
            (1, 0),
            sorted(scores[:2]),
            (max(scores) // 2, max(scores) - 1),
        ]
        lists.fill(
            anchor,
            eligible,
            windows := [ScoreWindow(low, high, 4) for low, high in bounds],
        )
        for window, (low, high) in zip(windows, bounds):
            in_range = sorted(
                (-score, row)
                for row, score in enumerate(scores)
                if eligible[row] and low <= score <= high
            )
            assert list(zip(-window.scores, window.rows)) == in_range[:4]


def test_scan_terminates_early_with_exact_top_k():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    lists = SortedLists.build(vectors)
    anchor = np.array([5, 0, -7])
    window = ScoreWindow(-math.inf, math.inf, 10)
    assert lists.fill(anchor, np.ones(len(vectors), bool), [window]) < len(vectors) / 15
    assert window.scores.tolist() == sorted(vectors @ anchor, reverse=True)[:10]


def test_scan_continues_when_threshold_equals_last_score():
    lists = SortedLists.build(np.ones((100, 2), int))
    window = ScoreWindow(-math.inf, math.inf, 3)
    lists.fill(np.array([1, 1]), np.ones(100, bool), [window])
    assert window.rows.tolist() == [0, 1, 2]


def test_handles_edge_case_rows_and_skew_across_shards_and_blocks(spark):
    rng = np.random.default_rng(2)
    labels = ["hot" if key % 3 else f"rare {key % 45}" for key in range(300)]
    rows = list(zip(range(300), rng.integers(-4, 5, (300, 5)).tolist(), labels))
    rows += [
        (key, [2, 2, 0, 0, 0], ["hot", ""][key % 4 // 2]) for key in range(300, 450)
    ]
    rows += [
        (450, [], "hot"),
        (460, [1] * 9, ""),
        (470, [1], "alone"),
        (480, [3], "apart"),
        (481, [-3], "apart"),
    ]
    invalid_rows = [
        (None, [9] * 5, "hot"),
        (500, None, "hot"),
        (510, [9, None], "hot"),
        (520, [2] * 5, None),
    ]
    df = spark.createDataFrame(rows + rows[:12] + invalid_rows, VECTORS_SCHEMA)
    df = df.withColumns(
        {name: F.lit("x") for name in ("key", "vector", "number", "shard", "rank")}
    )
    actual = mine_hard_negatives(
        df, df.filter("vec_id % 10 = 0"), shard_rows=40, block_anchors=8
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        brute_force_triples(rows + rows[:12], [row for row in rows if row[0] % 10 == 0])
    )


def test_score_window_bounds_are_inclusive(spark):
    scores = {1: 100, 2: 91, 3: 90, 4: 30, 5: 29}
    df = spark.createDataFrame(
        [
            (0, [1], "a"),
            *((key, [score], "ab"[key > 1]) for key, score in scores.items()),
        ],
        VECTORS_SCHEMA,
    )
    actual = mine_hard_negatives(df, df.filter("vec_id = 0")).collect()
    assert to_sorted_tuples(actual) == [(0, 1, 1, 3, 100, 90), (0, 1, 2, 4, 100, 30)]


def test_includes_large_magnitude_vectors_and_excludes_non_finite_ones(spark):
    magnitudes = [1.0, 2.0, 1e30, 5e29, 6e29, 1.5, math.nan, math.inf]
    input_rows = [
        (key, [magnitude, 1.0], "ab"[key > 2])
        for key, magnitude in enumerate(magnitudes)
    ]
    df = spark.createDataFrame(
        input_rows, "vec_id long, embedding array<double>, label string"
    )
    df = df.withColumn("embedding", quantize(F.col("embedding"), 256))
    rows = [
        (key, [math.floor(256 * value) for value in vector], label)
        for key, vector, label in input_rows[:6]
    ]
    expected = list(brute_force_triples(rows, rows))
    assert (0, 2, 1, 4, None, None) in expected
    assert to_sorted_tuples(mine_hard_negatives(df, df).collect()) == to_sorted_tuples(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    df = spark.createDataFrame([(0, [1], "a")], VECTORS_SCHEMA)
    assert mine_hard_negatives(df.limit(0), df).collect() == []
    assert mine_hard_negatives(df, df.limit(0)).collect() == []
