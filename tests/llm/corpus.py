"""Small synthetic corpora and helpers for the tests."""

import random

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  \t\n\v\f\r ",
    "a",
    " two  spaces and a trailing one ",
    "ÀB İI ΑΣ straße é ́x",
    "no break　wide\x1cseparator\x85next",
    "漢字と😀 \x00 � ▁ ▁▁marker▁",
    "it's `quoted` <|endoftext|> <s> 12,345.6 ... !?",
    "line\r\nbreak;\r {\r" + " " * 40 + "x",
]


def words(count, seed, letters="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def prose(count, seed, letters="abcdefghijklmnopqrstuvwxyz"):
    return " ".join(words(count, seed, letters))


def make_edge_case_docs():
    """Return documents covering edge-case texts, a very long text, a duplicate row, a duplicate key and a null key."""
    long_text = prose(120_000, "long")
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (90, long_text),
        (91, "twice"),
        (91, "twice"),
        (91, "other"),
        (None, "no key"),
    ]


def read_input_rows(data_root, table, scale="sf0.001"):
    return pq.read_table(data_root / scale / f"{table}.parquet").to_pylist()


def to_sorted_tuples(rows):
    """Return rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}
