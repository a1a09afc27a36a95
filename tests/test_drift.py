"""Test schema drift detection for JSON responses. All bodies built here are synthetic, some deliberately malformed."""

from shelftalk import schemas
from shelftalk.plans.monitoring.drift import (
    count_daily_paths,
    detect_schema_drift,
    json_changes,
)
from tests.support.builders import capture
from tests.support.shapes import detect_schema_changes
from tests.support.tables import assert_rows_equal


def test_json_changes(spark, tables):
    assert_rows_equal(
        json_changes(spark, tables.path), detect_schema_changes(tables.rows["captures"])
    )


def test_schema_drift_with_renames_type_changes_and_malformed_bodies(spark):
    def make_nested_json(leaf):
        return '{"deep":' + '[{"d":' * 11 + leaf + "}]" * 11 + "}"

    bodies_by_day = [
        [
            '{"items":[{"star":1},{"star":null}],"code":200,"void":null,"twice":1,"grid":[[{"x":1}]]}',
            make_nested_json("null"),
        ],
        [
            '{"items":[],"code":2.5e30,"void":true,"twice":{"lost":1},"twice":2}',
            make_nested_json('"null"'),
            "[{}]",
            None,
        ],
        ['{"code":1} junk', '{"cut":', '{"a":1},{"a":1}', "{}]", ""],
        [
            '{"void":null,"twice":3,"code":"200","items":[{"stars":1,"Star":2},7],"grid":[[{}]]}',
            make_nested_json("{}"),
            " {}\n",
        ],
    ]
    bodies = [
        (day, body)
        for day, daily_bodies in enumerate(bodies_by_day)
        for body in daily_bodies
    ]
    rows = [
        capture(i, seconds=86_400 * day, url=str(i), body=body)
        for i, (day, body) in enumerate(bodies)
    ]
    ignored_captures = [
        {"capture_id": 100},
        {"capture_id": -1, "http_status": 503},
        {"url": "other site", "source": "az"},
    ]
    rows += [
        rows[0],
        *(
            rows[0] | {"body": '{"unseen":1}'} | overrides
            for overrides in ignored_captures
        ),
    ]
    drift_df = detect_schema_drift(
        count_daily_paths(spark.createDataFrame(rows, schemas.CAPTURES_SCHEMA))
    )
    assert_rows_equal(drift_df, detect_schema_changes(rows))
    changes = {
        (row.path, row.change, row.previous_day.day, row.fetch_day.day)
        for row in drift_df.collect()
    }
    assert changes == {
        ("$.items[].star", "removed", 10, 13),
        ("$.items[].stars", "added", 10, 13),
        ("$.items[].Star", "added", 10, 13),
        ("$.code", "retyped", 11, 13),
        ("$.grid", "removed", 10, 11),
        ("$.grid", "added", 11, 13),
        ("$.grid[][].x", "removed", 10, 13),
        ("$.deep" + "[].d" * 11, "retyped", 11, 13),
    }
