"""Tests for filtering and upserting wide rows without shuffling them."""

import pytest
from pyspark.sql import functions as F

from shelftalk import schemas
from shelftalk.operators import bitmaps
from shelftalk.plans.store.maintenance import upsert_reviews
from shelftalk.sources.keyed_table import KeyedTable
from shelftalk.workspace import Workspace
from tests.support.builders import review, make_reviews_df
from tests.support.session import get_physical_plan, settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def count_shuffled_comments(df):
    """Execute the DataFrame and count the records written by shuffles that include the comment column."""

    def count_shuffle_records(node):
        shuffles_comment = (
            node.nodeName() == "Exchange" and "comment" in node.schema().catalogString()
        )
        child_records = sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )
        return child_records + (
            node.longMetric("shuffleRecordsWritten").value() if shuffles_comment else 0
        )

    with settings(df.sparkSession, NO_BROADCAST_CONF):
        df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("most_words", [1, 100])
def test_filter_by_row_ids_returns_only_selected_rows(spark, monkeypatch, most_words):
    monkeypatch.setattr(bitmaps, "_MOST_BROADCAST_WORDS", most_words)
    with Workspace(spark) as workspace, settings(spark, NO_BROADCAST_CONF):
        indexed_df = bitmaps.with_row_ids(spark.range(0, 500, 1, 3), workspace)
        filtered_df = bitmaps.filter_by_row_ids(
            indexed_df, indexed_df.filter("id % 7 = 0")
        )
        assert sorted(row.id for row in filtered_df.collect()) == list(range(0, 500, 7))
        assert ("BroadcastHashJoin" in get_physical_plan(filtered_df)) == (
            most_words == 100
        )


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    keys_df = spark.range(0, 500, 25).select(F.col("id").cast("int"))
    split_dfs = bitmaps.split_by_bloom_filter(
        spark.range(500), keys_df, ["id"], most_words=1
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert set(range(0, 500, 25)) < set(candidate_ids) and unmatched_ids
    assert sorted(candidate_ids + unmatched_ids) == list(range(500))


def test_upsert_shuffles_comments_of_updated_reviews_only(spark, tmp_path, monkeypatch):
    table = KeyedTable(
        spark,
        str(tmp_path),
        f"review_id binary, {schemas.REVIEWS_SCHEMA}, action string",
        ["review_id"],
    )
    upsert_reviews(table, make_reviews_df(spark, [review()] * 50))
    table.replace(table.read())
    original_upsert, shuffle_counts = table.upsert, []
    monkeypatch.setattr(
        table,
        "upsert",
        lambda df: shuffle_counts.append(count_shuffled_comments(df))
        or original_upsert(df),
    )
    upsert_reviews(
        table, make_reviews_df(spark, [review(votes_like="1")] * 2 + [review()] * 78)
    )
    assert shuffle_counts == [2] and count_shuffled_comments(table.read()) == 2
    assert dict(table.read().groupBy("action").count().collect()) == {
        "inserted": 78,
        "updated": 2,
    }
