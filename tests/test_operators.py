"""Test the generic DataFrame operators against plain Python reference implementations."""

import random
from fractions import Fraction
from itertools import combinations, count, pairwise

import pytest
from pyspark.sql import functions as F

from shelftalk.operators import similarity
from shelftalk.operators.components import connected_components
from shelftalk.operators.groups import first_per_key, last_per_key, top_per_key
from shelftalk.operators.joins import lookup_join, salted_join
from shelftalk.operators.ordering import with_row_numbers, with_prefix_sum
from shelftalk.operators.paging import find_pagination_ends, explode_range
from shelftalk.operators.similarity import find_similar_sets
from tests.support.cells import grouped
from tests.support.session import settings
from tests.support.tables import assert_rows_equal

# Skewed data: half of the rows share a single hot key.
ROWS = [
    {"key": "hot" if i % 2 else f"k{i % 7}", "at": i, "value": i % 5}
    for i in range(400)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        random.Random(1).sample(ROWS, len(ROWS)), "key string, at int, value int"
    )


def earlier(row):
    return [
        other
        for other in ROWS
        if other["key"] == row["key"] and other["at"] < row["at"]
    ]


def test_first_and_last_per_key(rows):
    groups = grouped(ROWS, lambda row: row["key"]).values()
    assert_rows_equal(
        first_per_key(rows, ["key"], ["at"]), [group[0] for group in groups]
    )
    last_with_size_df = last_per_key(rows, ["key"], ["at"], F.count("*").alias("size"))
    assert_rows_equal(
        last_with_size_df, [group[-1] | {"size": len(group)} for group in groups]
    )


def test_top_per_key(rows):
    expected = [
        row | {"place": len(earlier(row)) + 1} for row in ROWS if len(earlier(row)) < 3
    ]
    assert_rows_equal(top_per_key(rows, ["key"], ["at"], 3), expected)


def test_lookup_join_matches_int_to_bigint_keys_but_not_nulls(spark):
    facts_df = spark.createDataFrame([(1,), (2,), (None,)], "key bigint")
    lookup_df = spark.createDataFrame(
        [(1, "one"), (None, "none")], "key int, name string"
    )
    assert dict(lookup_join(facts_df, lookup_df, ["key"], "left").collect()) == {
        1: "one",
        2: None,
        None: None,
    }


def test_salted_join_returns_each_pair_once(rows):
    joined_df = salted_join(
        rows, rows.select("key", F.col("at").alias("other")), ["key"], piece_rows=16
    )
    assert_rows_equal(
        joined_df,
        [
            row | {"other": other["at"]}
            for row in ROWS
            for other in ROWS
            if row["key"] == other["key"]
        ],
    )


def test_prefix_sum_accumulates_across_blocks(rows):
    block = F.floor(F.col("at") / 16)
    prefix_sum_df = with_prefix_sum(
        rows, "before", F.col("value"), keys=["key"], block=block, order=["at"]
    )
    assert_rows_equal(
        prefix_sum_df,
        [
            row | {"before": sum(other["value"] for other in earlier(row))}
            for row in ROWS
        ],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, rows):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_numbers(rows, "number", keys=["key"], order=["at"])
    assert_rows_equal(
        numbered_df, [row | {"number": len(earlier(row)) + 1} for row in ROWS]
    )


def test_explode_range(spark):
    ranges = [
        (0, 0),
        (1, 3),
        (0, -1),
        (2, 1),
        (1, None),
        (1, 4096),
        (0, 10_000),
        (2**31 - 2, 2**31 - 1),
    ]
    ranges_df = spark.createDataFrame(ranges, "first int, last int")
    expected = [
        {"first": first, "last": last, "number": number}
        for first, last in ranges
        for number in range(first, (last or 0) + 1)
    ]
    assert_rows_equal(
        explode_range(
            ranges_df, "number", F.col("first"), F.col("last"), keys=["first"]
        ),
        expected,
    )


def test_find_pagination_ends(spark):
    rng = random.Random(2)
    pages_by_key = {
        key: {page: rng.random() < 0.85 for page in rng.sample(range(1, 8), 6)}
        for key in range(60)
    }
    pages = [
        (key, page, has_next)
        for key, has_next_by_page in pages_by_key.items()
        for page, has_next in has_next_by_page.items()
    ]
    end_pages = {
        key: next(page for page in count(1) if not has_next_by_page.get(page))
        for key, has_next_by_page in pages_by_key.items()
    }
    pages_df = spark.createDataFrame(pages, "key int, at int, goes_on boolean")
    assert_rows_equal(
        find_pagination_ends(pages_df, ["key"], F.col("at"), F.col("goes_on")),
        [
            {"key": key, "end_number": end, "end_found": end in pages_by_key[key]}
            for key, end in end_pages.items()
        ],
    )


def test_connected_components_with_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(200), 200)
    star = range(1000, 1300)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in star),
        (-1, -1),
        (-2, -3),
        (-3, -2),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect()
    components = [
        sorted(row.node for row in rows)
        for rows in grouped(actual, lambda row: row.label).values()
    ]
    assert sorted(components) == [[-3, -2], [-1], sorted(chain), list(star)]


def test_connected_components_of_empty_graph(spark):
    assert connected_components(
        spark.createDataFrame([], "a string, b string")
    ).isEmpty()


@pytest.mark.parametrize("threshold", [0.55, 0.6, 0.7, 0.8, 0.9])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)]
    base_sets = [set(rng.sample(vocabulary, size)) for size in range(1, 31)]
    edit_counts = (0, 1, 1, 1, 2, 3, 5)
    token_sets = {
        frozenset(base ^ set(rng.sample(vocabulary, edits)))
        for base in base_sets
        for edits in edit_counts
    }
    names = {tokens: " ".join(sorted(tokens)) for tokens in token_sets if tokens}
    expected = {
        frozenset((names[a], names[b])): len(a & b) / len(a | b)
        for a, b in combinations(names, 2)
        if Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold))
    }
    names_df = spark.createDataFrame(
        [(name,) for name in names.values()], "name string"
    )
    actual = find_similar_sets(names_df, threshold).collect()
    assert len(actual) == len(expected) > 20
    assert {
        frozenset((row.name_a, row.name_b)): row.similarity for row in actual
    } == expected


def count_similar_title_candidates(spark, monkeypatch, sides, num_titles):
    """Return the signature join's candidate rows for titles that differ by one word, split evenly across `sides`."""
    captured_dfs = []
    original_candidates = similarity._candidates
    monkeypatch.setattr(
        similarity,
        "_candidates",
        lambda *args: captured_dfs.append(original_candidates(*args))
        or captured_dfs[0],
    )
    name_col = F.concat(F.lit(" ".join("abcdefghijklmnopqrs") + " x"), "id")
    side_col = F.get(F.lit(sides), (F.col("id") % len(sides)).cast("int"))
    find_similar_sets(
        spark.range(num_titles).select(
            name_col.alias("name"), F.array(side_col).alias("sides")
        ),
        0.8,
        ["hb", "ty"],
    )
    return captured_dfs[0]


def test_same_side_near_duplicates_produce_no_candidates(spark, monkeypatch):
    assert (
        count_similar_title_candidates(spark, monkeypatch, ["hb"], 20_000).count() == 0
    )


def test_skewed_signature_is_spread_across_partitions(spark, monkeypatch):
    candidates_df = count_similar_title_candidates(
        spark, monkeypatch, ["hb", "ty"], 2000
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_counts = [
            row["count"]
            for row in candidates_df.groupBy("signature", F.spark_partition_id())
            .count()
            .collect()
        ]
    assert max(row_counts) < sum(row_counts) / 3


def test_find_similar_sets_rejects_unsupported_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_similar_sets(spark.createDataFrame([], "name string"), 0.5)
