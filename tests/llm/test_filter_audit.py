import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from shelftalk.llm.filter_audit import audit_filters, rank_filter_orders, text_flaws
from tests.llm.corpus import to_sorted_tuples, make_edge_case_docs, prose
from tests.support.session import get_physical_plan

FILTER_RESULTS_SCHEMA = (
    "shelf string, W boolean, X boolean, Y boolean, Z boolean, good boolean"
)
FILTERS = "WXYZ"


def brute_force_audit(rows):
    for group in {row["shelf"] or "" for row in rows}:
        group_rows, steps, total_removed = (
            [row for row in rows if (row["shelf"] or "") == group],
            [],
            Counter(),
        )
        for order in permutations(FILTERS):
            remaining, already_removed = group_rows, []
            for step, name in enumerate(order, 1):
                removed, remaining = [row for row in remaining if row[name]], [
                    row for row in remaining if not row[name]
                ]
                unique = sum(
                    [other for other in FILTERS if row[other]] == [name]
                    for row in group_rows
                )
                redundant = sum(bool(row[name]) for row in already_removed)
                lost = sum(bool(row["good"]) for row in removed)
                steps.append(
                    (
                        group,
                        "".join(order),
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        lost,
                        name,
                    )
                )
                already_removed += removed
                total_removed[name] += len(removed)
        yield from ((*counts, total_removed[name], name) for *counts, name in steps)


def audit(df):
    return audit_filters(
        df,
        {name: F.col(name) for name in FILTERS},
        F.col("shelf"),
        {"lost": F.col("good")},
    )


def test_audit_matches_brute_force_over_all_filter_orders(spark):
    rng = random.Random(0)
    rows = [
        {"shelf": rng.choice(["hot", "hot", "hot", "cold", "", None]), "Z": False}
        | {
            name: rng.choice([True, False, False, None])
            for name in ("W", "X", "Y", "good")
        }
        for _ in range(400)
    ]
    rows.append(dict.fromkeys([*FILTERS, "good"], False) | {"shelf": "spotless"})
    colliding_columns = {
        name: F.lit("x") for name in ("part", "game", "failed", "step", "kept", "lost")
    }
    audit_df = audit(
        spark.createDataFrame(rows, FILTER_RESULTS_SCHEMA).withColumns(
            colliding_columns
        )
    )
    assert to_sorted_tuples(audit_df.collect()) == to_sorted_tuples(
        brute_force_audit(rows)
    )
    assert "Join" not in get_physical_plan(
        audit_df
    ) and "EvalPython" not in get_physical_plan(audit_df)


def test_cheapest_order_accounts_for_overlapping_filters(spark):
    failures = ["WX"] * 50 + ["W"] + ["Y"] * 30 + [""] * 19
    costs = {"W": 1, "X": 1, "Y": 1.5, "Z": 0.25}
    rows = [
        {"shelf": str(i % 3)} | {name: name in failed for name in FILTERS}
        for i, failed in enumerate(failures)
    ]

    def total_cost(order):
        return sum(
            costs[name]
            for failed in failures
            for i, name in enumerate(order)
            if not {*failed} & {*order[:i]}
        )

    audit_df = audit(spark.createDataFrame(rows, FILTER_RESULTS_SCHEMA))
    actual = [
        (row.cost, row.filter_order)
        for row in rank_filter_orders(audit_df, costs).collect()
    ]
    assert actual == sorted(
        (total_cost(order), "".join(order)) for order in permutations(FILTERS)
    )
    # Ranking by cost per removed row alone would give WXYZ.
    assert actual[0][1] == "WYXZ"
    assert rank_filter_orders(audit_df.limit(0), costs).collect() == []
    with pytest.raises(Exception, match="no cost was given for filter Z"):
        rank_filter_orders(audit_df, dict.fromkeys("WXY", 1)).collect()


def test_empty_input_returns_no_rows(spark):
    assert audit(spark.createDataFrame([], FILTER_RESULTS_SCHEMA)).collect() == []
    assert (
        text_flaws(
            spark.createDataFrame([], "doc_id long, text string, lang string")
        ).collect()
        == []
    )


@pytest.mark.parametrize("names", [[], ["long"], list("ABCDEFGH")])
def test_rejects_invalid_filters(spark, names):
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(spark.range(1), dict.fromkeys(names, F.lit(True)), F.col("id"))


def test_text_filters_handle_boundary_values_and_edge_case_rows(spark):
    def make_text(n_words, n_distinct):
        return " \n".join(f"w{i % n_distinct}" for i in range(n_words))

    boundary_texts = [make_text(99, 99), make_text(100, 80), make_text(100, 79)]
    boundary_texts += ["A" + "😀" * 9, "A" + "😀" * 8, "a A a\xa0a", "a|b"]
    rows = make_edge_case_docs() + list(
        enumerate(
            [*boundary_texts, "twice", "no key", prose(120_000, "long") + "#"], 100
        )
    )

    def expected_flags(key, text):
        words = text.encode().split()
        same_text_keys = [
            other for other, other_text in rows if (other_text or "") == text
        ]
        n_uppercase = sum("A" <= char <= "Z" for char in text)
        is_duplicate = key is not None and any(
            other is not None and other < key for other in same_text_keys
        )
        is_repetitive, has_symbols = 100 * len(set(words)) < 80 * len(words), bool(
            set(text) & set("#$%&*|")
        )
        return (
            key,
            None,
            len(words) < 100,
            is_repetitive,
            10 * n_uppercase > len(text),
            has_symbols,
            is_duplicate,
        )

    df = spark.createDataFrame(
        [(*row, None) for row in rows], "doc_id long, text string, lang string"
    )
    flags_df = text_flaws(
        df.withColumns(
            {name: F.lit("x") for name in ("key", "part", "words", "digest")}
        )
    )
    assert to_sorted_tuples(flags_df.collect()) == to_sorted_tuples(
        expected_flags(key, text or "") for key, text in rows
    )
