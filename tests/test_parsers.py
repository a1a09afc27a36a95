"""Test the sites' JSON against the keys the parsers read. All response bodies built here are synthetic."""

import json
from collections import Counter, defaultdict

from shelftalk import schemas
from shelftalk.plans.monitoring.drift import count_daily_paths, detect_schema_drift
from shelftalk.plans.monitoring.parsers import (
    compute_schema_coverage,
    find_breaking_changes,
    get_expected_paths,
    parser_breaks,
    parser_coverage,
)
from tests.support.builders import capture
from tests.support.sequential import json_object, responses
from tests.support.shapes import JSON_TYPES, detect_schema_changes
from tests.support.tables import assert_rows_equal

REVIEW_JSON_PATH = "$.data.approvedUserContent.approvedUserContentList[]"


def iter_json_objects(value, path="$"):
    if isinstance(value, dict):
        yield path, value
        for key, member in value.items():
            yield from iter_json_objects(member, f"{path}.{key}")
    elif isinstance(value, list):
        for item in value:
            yield from iter_json_objects(item, f"{path}[]")


def test_parser_coverage(spark, tables):
    parser_paths = {
        (row.source, row.kind, row.path, row.parent)
        for row in get_expected_paths(spark).collect()
    }
    parent_counts = Counter()
    occurrences = defaultdict(list)
    expected = []
    for row in responses(tables.rows["captures"]).values():
        for parent, members in iter_json_objects(
            json_object(row["body"]) if row["source"] in ("hb", "ty") else None
        ):
            parent_counts[row["source"], row["kind"], parent] += 1
            for name, member in members.items():
                occurrence = row["fetched_at"].date(), JSON_TYPES.get(type(member))
                occurrences[
                    row["source"], row["kind"], f"{parent}.{name}", parent
                ].append(occurrence)
    for key in parser_paths | occurrences.keys():
        source, kind, path, parent = key
        days, types = zip(*occurrences[key]) if key in occurrences else ((), ())
        status = "ignored" if key not in parser_paths else "read" if days else "unseen"
        expected.append(
            {
                "source": source,
                "kind": kind,
                "path": path,
                "status": status,
                "holders": parent_counts[source, kind, parent],
            }
            | {
                "occurrences": len(days),
                "nulls": types.count(None),
                "types": sorted(set(types) - {None}),
            }
            | {
                "first_day": min(days, default=None),
                "last_day": max(days, default=None),
            }
        )
    assert_rows_equal(parser_coverage(spark, tables.path), expected)


def test_parser_breaks(spark, tables):
    readable_types = {
        (row.source, row.kind, row.path): row.readable
        for row in get_expected_paths(spark).collect()
    }
    expected = [
        row
        for row in detect_schema_changes(tables.rows["captures"])
        if (
            compatible_types := readable_types.get(
                (row["source"], row["kind"], row["path"])
            )
        )
        and (
            row["change"] == "removed"
            or set(row["types"]) - {*compatible_types, *row["previous_types"]}
        )
    ]
    assert_rows_equal(parser_breaks(spark, tables.path).drop("successor"), expected)


def test_reports_only_breaking_changes_and_detects_renamed_fields(spark):
    before = {
        "star": 5,
        "contentType": 1,
        "createdAt": "x",
        "order": {},
        "badge": 1,
        "reactions": {"clap": 1, "ha": 1},
    }
    after = {
        "stars": 5,
        "rank": 1,
        "Star": True,
        "contentType": "1",
        "order": [],
        "reactions": {"applause": 1},
    }
    bodies = (
        {"data": {"approvedUserContent": {"approvedUserContentList": [item]}}}
        for item in (before, after)
    )
    rows = [
        capture(day, seconds=86_400 * day, url=str(day), body=json.dumps(body))
        for day, body in enumerate(bodies)
    ]
    paths_df = count_daily_paths(spark.createDataFrame(rows, schemas.CAPTURES_SCHEMA))
    assert {
        (row.path, row.change, row.successor)
        for row in find_breaking_changes(detect_schema_drift(paths_df)).collect()
    } == {
        (f"{REVIEW_JSON_PATH}.star", "removed", f"{REVIEW_JSON_PATH}.stars"),
        (
            f"{REVIEW_JSON_PATH}.reactions.clap",
            "removed",
            f"{REVIEW_JSON_PATH}.reactions.applause",
        ),
        (f"{REVIEW_JSON_PATH}.createdAt", "removed", None),
        (f"{REVIEW_JSON_PATH}.order", "retyped", None),
    }
    coverage = {
        row.path: (row.status, row.holders, row.occurrences)
        for row in compute_schema_coverage(paths_df).collect()
    }
    assert [
        coverage[f"{REVIEW_JSON_PATH}.{name}"]
        for name in ("star", "stars", "customer", "customer.name")
    ] == [
        ("read", 2, 1),
        ("ignored", 2, 1),
        ("unseen", 2, 0),
        ("unseen", 0, 0),
    ]
    assert coverage["$.products[].variantList[].properties.Renk.displayValue"] == (
        "unseen",
        0,
        0,
    )
