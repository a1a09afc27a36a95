import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelftalk.llm import jobs
from shelftalk.llm.link_groups import connected_components
from shelftalk.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from shelftalk.workspace import Workspace
from tests.llm.corpus import (
    DOCS_SCHEMA,
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_docs,
    prose,
    find_connected_components,
)
from tests.support.session import get_physical_plan, settings


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        format(xxh64_intdigest(b" ".join(shingle), 42), "064b") for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def brute_force_components(fingerprints, max_distance):
    edges = (
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def expected_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = brute_force_components(fingerprints, 2)
    group_ids = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        if doc_id is not None:
            group_ids[roots[fingerprint]] = min(
                doc_id, group_ids.get(roots[fingerprint], doc_id)
            )
    return [
        (doc_id, fingerprint, group_ids.get(roots[fingerprint]))
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def test_simhash_groups_job_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(data_root, "documents")
    ]
    expected = [
        (doc_id, format(fingerprint, "016x"), group_id)
        for doc_id, fingerprint, group_id in expected_groups(rows)
    ]
    assert to_sorted_tuples(
        jobs.simhash_groups(spark, str(data_root / "sf0.001")).collect()
    ) == to_sorted_tuples(expected)


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs_df = spark.createDataFrame(make_edge_case_docs(), DOCS_SCHEMA).withColumns(
        {"fingerprint": F.lit("x"), "key": F.lit("x")}
    )
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in find_near_duplicate_groups(
            docs_df
        ).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        expected_groups(make_edge_case_docs())
    )


@pytest.mark.parametrize(("distance", "crowd"), [(0, 32), (2, 1000), (2, 3), (3, 8)])
def test_oversized_buckets_preserve_connected_components(spark, distance, crowd):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(8)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5)))
        for _ in range(700)
    ]
    fingerprints = [
        (rng.choice(centres[: rng.choice([1, 8])]) ^ mask) - 2**63
        for mask in flip_masks
    ]
    fingerprints_df = spark.createDataFrame(
        list(enumerate(fingerprints)), "key long, fingerprint long"
    )
    actual = group_fingerprints(fingerprints_df, distance, crowd).collect()
    assert len(actual) == len(fingerprints)
    assert {row.fingerprint: row.root for row in actual} == brute_force_components(
        fingerprints, distance
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    base_text = prose(4000, 1)
    other_text = prose(50, 2)
    rows = [
        (5, base_text),
        (3, base_text + " more"),
        (3, base_text + " more"),
        (None, base_text),
        (5, other_text),
        (None, "alone"),
        (8, None),
    ]
    docs_df = spark.createDataFrame([*rows, (9, "")], DOCS_SCHEMA).withColumn(
        "row", F.lit(1)
    )
    assert to_sorted_tuples(
        drop_near_duplicates(docs_df).collect()
    ) == to_sorted_tuples((*rows[i], 1) for i in (1, 4, 5, 6))


def test_deduplication_shuffles_text_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            drop_near_duplicates(
                spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
            )
        )
    assert plan.count("Exchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_groups(spark.createDataFrame([], DOCS_SCHEMA)).collect()
        == []
    )


def test_connected_components_merges_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(3).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(200, 260)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    with Workspace(spark) as workspace:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long"), workspace, 40
        ).collect()
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (node, root) for node, root in roots.items() if node != root
    )
