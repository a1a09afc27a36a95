import re
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelftalk.llm import decontamination, wu_manber
from shelftalk.llm.arrays import sizes_to_offsets
from shelftalk.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    count_documents_per_item,
    split_contaminated,
)
from shelftalk.llm.wu_manber import PatternSet
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    make_edge_case_docs,
    prose,
    words,
)
from tests.support.session import get_physical_plan

ITEMS = "item_id long, text string"


def build_pattern_set(patterns):
    offsets = sizes_to_offsets([len(pattern) for pattern in patterns])
    return PatternSet(b"".join(patterns), offsets[:-1], offsets[1:])


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_overlap(docs, items, window):
    items_by_ngram = {}
    for key, text in items:
        tokens = split(text)
        for start in range(max(1, len(tokens) - window + 1) if tokens else 0):
            items_by_ngram.setdefault(tuple(tokens[start : start + window]), set()).add(
                key
            )
    for key, text in docs:
        tokens, hit_positions, item_ids = split(text), set(), set()
        for size in set(map(len, items_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if matched_ids := items_by_ngram.get(
                    tuple(tokens[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        boundaries = (
            sorted(pos for pos in hit_positions if pos + step not in hit_positions)
            for step in (-1, 1)
        )
        spans = [(first, last + 1) for first, last in zip(*boundaries)]
        yield key, len(tokens), len(hit_positions), spans, sorted(
            map(str, item_ids - {None})
        )


def collect_tuples(df):
    return [
        (row.doc_id, row.n_words, row.n_hit, list(map(tuple, row.spans)), row["items"])
        for row in df.collect()
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", min_size=1, max_size=40), max_size=8),
    st.lists(st.integers(0, 9), max_size=200),
)
def test_finds_all_pattern_occurrences(patterns, choices):
    patterns = [pattern.encode() for pattern in patterns]
    text = b"".join([*patterns, *[b"a", b"b"] * 5][choice] for choice in choices)
    expected = [
        (pos, i)
        for pos in range(len(text))
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, pos)
    ]
    assert sorted(zip(*build_pattern_set(patterns).find(text))) == expected


def test_matches_across_lane_boundaries_and_with_long_patterns():
    patterns = [prose(size, size).encode() for size in (8, 400)]
    for pattern in patterns:
        text = b"".join(b"." * gap + pattern for gap in range(300))
        assert len(build_pattern_set([pattern]).find(text)[0]) == 300
        assert len(build_pattern_set([pattern + b"!"]).find(text)[0]) == 0


def test_shift_table_skips_most_positions(monkeypatch):
    patterns = build_pattern_set([prose(10, seed).encode() for seed in range(3000)])
    text = prose(50_000, "text").encode()
    original_slots = wu_manber._PatternGroup._slots
    lookup_counts = []
    monkeypatch.setattr(
        wu_manber._PatternGroup,
        "_slots",
        lambda *args: lookup_counts.append(len(args[2])) or original_slots(*args),
    )
    patterns.find(text)
    assert sum(lookup_counts) < len(text) / 15


@pytest.mark.parametrize("part_bytes", [1 << 20, 700])
def test_edge_cases_match_brute_force_with_single_or_multiple_parts(spark, part_bytes):
    quiz = words(30, "quiz")
    long_words = words(120_000, "long")
    items = [
        (10, " ".join(quiz)),
        (9, " ".join(quiz[5:18])),
        (9, "Twice"),
        (None, "no key"),
        (11, "la " * 30),
    ]
    items += [
        (12, " ".join(long_words[-12:])),
        (13, prose(150, "item")),
        (10, " ".join(quiz)),
    ]
    items += [(20 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = make_edge_case_docs() + [
        (100, f"Intro: {', '.join(quiz[:12]).upper()}; then\n{'-'.join(quiz[15:])}."),
        (101, " ".join(quiz[:9])),
        (102, " ".join(quiz[9:18])),
        (103, f"x{' '.join(quiz[:10])} {' '.join(quiz[:10])}é"),
        (104, "la " * 500 + prose(150, "item")),
        (105, "àb İi"),
    ]
    conflicting_columns = {
        name: F.lit("x") for name in ("n_hit", "ITEMS", "item_id", "part", "a.b")
    }
    docs_df, benchmark = (
        spark.createDataFrame(*args) for args in [(docs, DOCS_SCHEMA), (items, ITEMS)]
    )
    overlap_df = find_contamination(
        docs_df.withColumns(conflicting_columns), benchmark, part_bytes=part_bytes
    )
    assert overlap_df.columns == [
        "doc_id",
        "text",
        "item_id",
        "part",
        "a.b",
        "n_words",
        "n_hit",
        "spans",
        "items",
    ]
    assert to_sorted_tuples(collect_tuples(overlap_df)) == to_sorted_tuples(
        brute_force_overlap(docs, items, 10)
    )


def test_benchmark_parts_respect_size_limit(spark):
    items = [
        (str(key), "the same text" if key % 3 else prose(8, key)) for key in range(100)
    ]
    parts = [
        part.to_pylist()
        for part in decontamination._parts(
            spark.createDataFrame(items, ["item", "text"]), 1000
        )
    ]
    assert sorted(
        (row["item"], row["text"]) for part in parts for row in part
    ) == sorted(items)
    assert (
        max(sum(len(row["item"] + row["text"]) for row in part) for part in parts)
        <= 1000
    )


def test_drops_documents_by_contamination_ratio_without_shuffle(spark):
    docs = spark.createDataFrame(
        [(1, "a b c d"), (2, "a b x y z"), (3, "b a"), (4, None)], DOCS_SCHEMA
    )
    overlap_df = find_contamination(
        docs, spark.createDataFrame([(1, "a b c")], ITEMS), window=2
    )
    for max_ratio, expected_ids in [(0, [3, 4]), (0.5, [2, 3, 4])]:
        assert [
            row.doc_id for row in drop_contaminated(overlap_df, max_ratio).collect()
        ] == expected_ids
    assert (
        "Exchange" not in get_physical_plan(overlap_df)
        and get_physical_plan(drop_contaminated(overlap_df)).count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(("margin", "least_words"), [(0, 1), (2, 3)])
def test_split_matches_brute_force_and_removes_all_contamination(
    spark, margin, least_words
):
    items = [
        (1, "a b c"),
        (2, "twice"),
        (3, " ".join(words(120_000, "long")[5000:5004])),
    ]
    docs = make_edge_case_docs() + [
        (100, "a b A, B, C c"),
        (101, "a b c"),
        (102, prose(3000, 1, "abc") + " a b c x y z" * 500),
    ]
    expected = []
    for (key, text), (_, n_words, n_hit, spans, _) in zip(
        docs, brute_force_overlap(docs, items, 3), strict=True
    ):
        removed = {
            pos for start, stop in spans for pos in range(start - margin, stop + margin)
        }
        tokens, runs = split(text), (
            list(run)
            for is_removed, run in groupby(range(n_words), removed.__contains__)
            if not is_removed
        )
        pieces = (
            [tokens[run[0] : run[-1] + 1] for run in runs if len(run) >= least_words]
            if n_hit
            else [tokens]
        )
        expected += [(key, piece_no, piece) for piece_no, piece in enumerate(pieces)]

    docs_df, benchmark = (
        spark.createDataFrame(*args) for args in [(docs, DOCS_SCHEMA), (items, ITEMS)]
    )
    overlap_df = find_contamination(
        docs_df.withColumn("PIECE_NO", F.lit("x")), benchmark, window=3
    )
    clean_df = split_contaminated(overlap_df, margin=margin, least_words=least_words)
    assert to_sorted_tuples(
        (key, piece_no, split(text)) for key, piece_no, text in clean_df.collect()
    ) == to_sorted_tuples(expected)
    assert (
        find_contamination(clean_df, benchmark, window=3).filter("n_hit > 0").count()
        == 0
    )
    assert "Exchange" not in get_physical_plan(clean_df)


def test_split_preserves_original_text_and_documents_are_counted_per_item(spark):
    docs = [
        (1, "Ünlü Söz: A-b, c! Then\n\n😀 more."),
        (2, None),
        (3, " ... "),
        *[(4, "a b c a b c")] * 2,
    ]
    benchmark = spark.createDataFrame(
        [(7, "a b c"), (7, "a b c"), (8, "unseen"), (9, None), (None, "q")], ITEMS
    )
    overlap_df = find_contamination(spark.createDataFrame(docs, DOCS_SCHEMA), benchmark)
    expected = [
        (1, 0, "Ünlü Söz: "),
        (1, 1, "Then\n\n😀 more."),
        (2, 0, None),
        (3, 0, " ... "),
    ]
    assert split_contaminated(overlap_df).collect() == expected
    assert split_contaminated(overlap_df.limit(0)).collect() == []
    assert sorted(count_documents_per_item(overlap_df, benchmark).collect()) == [
        ("7", 3),
        ("8", 0),
        ("9", 0),
    ]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], DOCS_SCHEMA)
    benchmark = spark.createDataFrame([(1, "a")], ITEMS)
    assert collect_tuples(find_contamination(docs, benchmark.limit(0))) == [
        (1, 2, 0, [], [])
    ]
    assert find_contamination(docs.limit(0), benchmark).collect() == []
