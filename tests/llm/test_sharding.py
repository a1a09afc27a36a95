import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelftalk.llm import jobs
from shelftalk.llm.sharding import assign_shards, jump_hash, rows_to_move, write_shards
from tests.llm.corpus import (
    DOCS_SCHEMA,
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_docs,
)
from tests.support.session import get_physical_plan


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(500)),
    ]
    shard_counts = [1, 2, 40, 41, 2**31 - 1]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key long")
    for key, *actual in keys_df.select(
        "key", *(jump_hash(F.col("key"), count) for count in shard_counts)
    ).collect():
        assert actual == [reference_jump_hash(key, count) for count in shard_counts]


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_df = rows_to_move(spark.range(41_000), 40, 41, "id")
    assert "Python" not in get_physical_plan(moved_df)
    rows = moved_df.collect()
    assert {row.new_shard for row in rows} == {40}
    assert 850 < len(rows) < 1150


def test_write_shards_handles_edge_cases_skew_and_column_name_collisions(
    spark, tmp_path
):
    rows = make_edge_case_docs() + [(7, "hot")] * 200
    extra_columns = {
        name: F.lit("x") for name in ("shard", "SLOT", "block", "key", "a.b")
    } | {"row": F.expr("map(1, 2)")}
    write_shards(
        spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(extra_columns),
        str(tmp_path / "out"),
        5,
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert set(output_df.columns) == {
        "doc_id",
        "text",
        "block",
        "key",
        "row",
        "a.b",
        "shard",
        "slot",
    }
    assert to_sorted_tuples(
        output_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(rows)
    assert_contiguous_slots(output_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(spark.createDataFrame([], DOCS_SCHEMA), 3).collect() == []


def test_manifest_describes_every_document(spark, data_root):
    manifest = jobs.document_shards(spark, str(data_root / "sf0.001")).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(data_root, "documents")
    }
    assert to_sorted_tuples(row[:3] for row in manifest) == to_sorted_tuples(
        (k, len(t) + 16, zlib.crc32(t)) for k, t in texts.items()
    )
    assert all(
        0 <= row.shard < 40 and row.grown_shard in (row.shard, 40) for row in manifest
    )
    assert_contiguous_slots(manifest)
    for row in manifest:
        key = xxh64_intdigest(str(row.doc_id).encode(), seed=42)
        assert (row.shard, row.grown_shard) == (
            reference_jump_hash(key, 40),
            reference_jump_hash(key, 41),
        )
