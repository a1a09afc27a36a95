import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelftalk.llm import jobs
from shelftalk.llm.differencing import partition_balanced, pack_bins
from shelftalk.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpus import DOCS_SCHEMA, read_input_rows, make_edge_case_docs


def assert_packed(pieces, rows, tokenizer_name, capacity):
    """Assert that pieces cover every token exactly once and leave no gaps in a sequence. Return the sequence sizes."""
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(tokenizer_name))
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert len(by_document) == len(rows)
    for key, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        start = 0
        for piece in sorted(by_document[key], key=lambda piece: piece.start):
            piece_ids = ids[start : start + piece.length]
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
                start,
                len(ids),
                zlib.crc32(piece_ids),
            )
            start += piece.length
        assert start == len(ids)
    sizes = []
    for spans in by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        *starts, size = accumulate(lengths, initial=0)
        assert list(offsets) == starts and size <= capacity
        sizes.append(size)
    return sizes


@pytest.mark.parametrize("parts", [2, 3, 7, 40])
def test_differencing_matches_reference_implementation(parts):
    sizes = np.random.default_rng(parts).integers(1, 10**9, 60).tolist()
    partitions = [[size] + [0] * (parts - 1) for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(
            partitions, key=lambda sums: max(sums) - min(sums)
        )
        partitions.append(
            [
                small + large
                for small, large in zip(sorted(first), sorted(second, reverse=True))
            ]
        )
    assert sorted(np.bincount(partition_balanced(sizes, parts), sizes)) == sorted(
        partitions[0]
    )


def test_differencing_matches_textbook_partitions():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition_balanced(sizes, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(partition_balanced(sizes, 3), sizes)) == [8, 11, 11]


def test_adds_bins_until_none_overflows():
    assert pack_bins(np.array([6, 6, 6]), 10).max() == 2


@given(st.lists(st.integers(1, 100), min_size=1, max_size=200))
def test_bins_are_non_empty_and_within_capacity(sizes):
    totals = np.bincount(pack_bins(np.array(sizes), 100), sizes)
    assert 0 < totals.min() <= totals.max() <= 100


@pytest.mark.parametrize("tokenizer", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_edge_case_texts_losslessly_across_pools(spark, tokenizer):
    rows = [(key or None, text) for key, (_, text) in enumerate(make_edge_case_docs())]
    docs_df = (
        spark.createDataFrame(rows, DOCS_SCHEMA)
        .coalesce(2)
        .withColumns({"start": F.lit("x"), "key": F.lit("x")})
    )
    pieces_df = pack_documents(
        docs_df,
        jobs.get_tokenizer_path(tokenizer),
        end_id=1,
        capacity=100,
        grain=4,
        pool_pieces=500,
    )
    sizes = assert_packed(pieces_df.collect(), rows, tokenizer, 100)
    sequences = assemble_sequences(pieces_df, pad_id=-7, capacity=100).collect()
    assert sorted(
        sum(token != -7 for token in row.input_ids) for row in sequences
    ) == sorted(sizes)
    assert all(
        len(row.input_ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 100)
        for row in sequences
    )


def test_packs_each_duplicate_row_and_handles_empty_input(spark):
    pieces = jobs.build_packing_plan(
        spark.createDataFrame([(1, "a")] * 3, DOCS_SCHEMA).coalesce(1)
    ).collect()
    assert sorted((piece.offset, piece.length) for piece in pieces) == [
        (0, 2),
        (2, 2),
        (4, 2),
    ]
    assert (
        jobs.build_packing_plan(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
    )


def test_dataset_packs_with_under_one_percent_padding(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_input_rows(data_root, "documents", "sf0.01")
    ]
    pieces = jobs.packed_pieces(spark, str(data_root / "sf0.01")).collect()
    assert np.mean(assert_packed(pieces, rows, "word_bpe_49k.json", 2048)) > 0.99 * 2048
