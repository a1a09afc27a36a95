import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shelftalk.llm import jobs
from shelftalk.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    DOCS_SCHEMA,
    read_input_rows,
    to_sorted_tuples,
    make_edge_case_docs,
    prose,
    words,
)


def brute_force_passage_dedup(rows, window):
    """Yield each row's key, word count, removed word count and remaining text."""
    docs = [(key, tuple((text or "").encode().split())) for key, text in rows]
    min_key_by_ngram = {}
    for key, tokens in sorted(doc for doc in docs if doc[0] is not None):
        for i in range(len(tokens) - window + 1):
            min_key_by_ngram.setdefault(tokens[i : i + window], key)
    for key, tokens in docs:
        starts = [
            i
            for i in range(len(tokens) - window + 1)
            if key is not None and min_key_by_ngram[tokens[i : i + window]] < key
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        yield key, len(tokens), len(removed), b" ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )


def assert_matches_brute_force(docs_df, rows, window):
    actual = remove_repeated_passages(docs_df, window=window).collect()
    normalized = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            b" ".join((row.text or "").encode().split()),
        )
        for row in actual
    ]
    assert to_sorted_tuples(normalized) == to_sorted_tuples(
        brute_force_passage_dedup(rows, window)
    )
    return actual


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(2, "abcdefghijklmnopqrstuvwxyz"), (9, "ab")]
)
def test_matches_brute_force_on_graphs_with_branches_and_cycles(
    spark, window, vocabulary
):
    rng = random.Random(window)
    rows = [
        (rng.randrange(-20, 20), " ".join(rng.choices(vocabulary, k=rng.randrange(60))))
        for _ in range(50)
    ]
    rows += [(30, "a " * 40), (31, "a " * 25), (32, "a b " * 20), (33, "b a " * 30)]
    assert_matches_brute_force(spark.createDataFrame(rows, DOCS_SCHEMA), rows, window)


def test_handles_edge_case_rows_skew_and_column_name_collisions(spark):
    passage = prose(70, "passage")
    long_doc_words = words(120_000, "long")
    rows = make_edge_case_docs() + [
        (100 + i, f"{prose(i % 7, i)} {passage} {prose(i % 3, -i)}") for i in range(300)
    ]
    rows += [
        (500, " ".join(long_doc_words[-50:])),
        (501, " ".join(long_doc_words[:49])),
        (None, passage),
    ]
    rows += [(502, f"keep\tthis\n{passage} and\n\nthat")] * 2 + [
        (503, prose(60, 0) + "\n" + prose(60, 0))
    ] * 2
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {name: F.lit("x") for name in ("key", "n_words", "firsts")}
    )
    actual = {row.doc_id: row for row in assert_matches_brute_force(docs_df, rows, 50)}
    assert (actual[502].text, actual[502].removed, actual[502].key) == (
        "keep\tthis\nand\n\nthat",
        [(2, 72)],
        "x",
    )
    assert all(
        actual[key].text == text
        for key, text in rows
        if key in (0, 1, 3, 5, 90, 501, 503)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(spark.createDataFrame([], DOCS_SCHEMA)).collect() == []
    )


def test_dataset_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_input_rows(data_root, "documents", "sf0.01")
    ]
    expected = [
        (*counts, sha256(deduped_text).hexdigest())
        for *counts, deduped_text in brute_force_passage_dedup(rows, 50)
    ]
    assert to_sorted_tuples(
        jobs.passage_dedup(spark, str(data_root / "sf0.01")).collect()
    ) == to_sorted_tuples(expected)
