from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelftalk.llm import jobs
from shelftalk.llm.chunk_table import END_OF_CHUNK, ChunkCache
from shelftalk.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpus import (
    DOCS_SCHEMA,
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_docs,
)
from tests.support.session import get_physical_plan


@pytest.fixture(scope="module")
def model():
    return jobs.get_tokenizer_path("piece_bpe_32k.model")


def reference_round_trip(model_path, rows):
    processor = SentencePieceProcessor(model_file=model_path)
    return [
        (key, ids := processor.encode(text or ""), processor.decode(ids))
        for key, text in rows
    ]


@pytest.mark.parametrize("block_bytes", [1, 200])
def test_round_trip_matches_sentencepiece_on_edge_case_rows(spark, model, block_bytes):
    docs_df = (
        spark.createDataFrame(make_edge_case_docs(), DOCS_SCHEMA)
        .coalesce(2)
        .withColumns({"ids": F.lit(1), "block": F.lit(1)})
    )
    actual = decode_pieces(
        encode_pieces(docs_df, model, block_bytes=block_bytes), model
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_round_trip(model, make_edge_case_docs())
    )


def test_empty_input_returns_no_rows(spark, model):
    assert encode_pieces(spark.createDataFrame([], DOCS_SCHEMA), model).collect() == []


def test_decode_handles_null_empty_control_and_invalid_ids(spark, model):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, 2],), ([32_000],), ([-1],), ([5, None],)],
        "ids array<int>",
    )
    assert [
        row.decoded for row in decode_pieces(ids_df.coalesce(1), model).collect()
    ] == ["", "", "", None, None, None]


def test_dataset_matches_sentencepiece_without_extra_shuffles(spark, data_root, model):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_input_rows(data_root, "documents", "sf0.01")
    ]
    expected = [
        (
            key,
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for key, ids, text in reference_round_trip(model, rows)
    ]
    actual_df = jobs.sentencepiece_round_trip(spark, str(data_root / "sf0.01"))
    assert get_physical_plan(actual_df).count("Exchange") == 2
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(expected)


def test_chunk_is_segmented_once_until_cache_is_full():
    cache_misses = []

    def segment(chunks):
        cache_misses.extend(chunks)
        return np.ravel([(len(chunk), END_OF_CHUNK) for chunk in chunks])

    cache = ChunkCache(segment, capacity=4)
    results = [
        cache.look_up(chunks)
        for chunks in ([b"a", b"bb"], [b"bb", b"ccc"], [b"ccc", b"a"])
    ]
    assert [np.frombuffer(result, "<i4")[::2].tolist() for result in results] == [
        [1, 2],
        [2, 3],
        [3, 1],
    ]
    assert cache_misses == [b"a", b"bb", b"ccc", b"ccc", b"a"]
