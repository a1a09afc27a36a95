"""Test the physical plan properties that let the jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from shelftalk.collection.pages import index_pages, parse_pages
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.paging import explode_range
from shelftalk.operators.partitions import get_task_slots
from shelftalk.plans.monitoring.fetches import fetch_reliability
from shelftalk.plans.ratings import buyers, complaints, highlights, products
from shelftalk.plans.store import exchange, maintenance
from shelftalk.plans.store.views import review_count
from shelftalk.sites import ALL_SITES
from shelftalk.sources import store
from shelftalk.sources.dataset import Dataset, open_with_writable_store
from shelftalk.sources.ratings import RatingTables
from shelftalk.workspace import materialize
from tests.support.cells import stored
from tests.support.session import get_physical_plan, count_scanned_rows, settings
from tests.support.tables import assert_rows_equal

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def parsed(spark, sample):
    """Return parsed pages for all sites, with the input captures split into one file per core."""
    dataset = Dataset(spark, sample.path)
    captures_df = materialize(
        dataset.captures.repartition(get_task_slots(dataset.captures)), "captures"
    )
    return parse_pages(captures_df, dataset.runs, list(ALL_SITES.values()))


def get_scan_detail(df, detail):
    return " ".join(
        re.findall(
            rf"^{detail}: (.*)$", get_physical_plan(df, "formatted"), re.MULTILINE
        )
    )


def test_bodies_are_read_once_and_never_shuffled(spark, parsed):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(parsed, "formatted")
    assert get_scan_detail(parsed, "ReadSchema").count("body") == 1
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1
    exchange_inputs = re.findall(
        r"^\(\d+\) \w*Exchange\nInput (.*)$", plan, re.MULTILINE
    )
    assert exchange_inputs
    assert not any("body" in columns for columns in exchange_inputs)


def test_run_site_and_page_kind_filters_are_pushed_down(spark, parsed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        pushed_filters = get_scan_detail(parsed, "PushedFilters")
    for predicate in (
        "GreaterThanOrEqual(run_id",
        "EqualTo(source,hb)",
        "EqualTo(kind,reviews)",
    ):
        assert predicate in pushed_filters


def test_page_index_prunes_review_text(parsed):
    read_schema = get_scan_detail(
        index_pages(materialize(parsed, "parsed")), "ReadSchema"
    )
    assert "reviews:array<struct<broken:boolean,review_date:date>>" in read_schema


@pytest.mark.parametrize(
    ("job", "column"), [(fetch_reliability, "body"), (review_count, "comment")]
)
def test_count_jobs_prune_text_columns(spark, sample, job, column):
    assert column not in get_scan_detail(job(spark, sample.path), "ReadSchema")


def test_store_read_avoids_checkpoint_join_and_review_shuffle(spark, sample, tmp_path):
    reviews_df = open_with_writable_store(
        spark, sample.path, str(tmp_path), inherit_reviews=True
    ).store.reviews()
    assert_rows_equal(reviews_df, stored(sample.rows))
    assert "checkpoints" not in get_scan_detail(reviews_df, "Location")
    assert "hashpartitioning" not in get_physical_plan(reviews_df)


@pytest.mark.parametrize("report", [products.rate_products, highlights.most_reviewed])
def test_counts_and_titles_come_from_one_scan(spark, sample, report):
    assert (
        get_scan_detail(
            report(store.read_committed_reviews(spark, sample.path)), "PushedFilters"
        ).count("(product_url)")
        == 1
    )


def test_site_filter_is_pushed_down(spark, sample):
    assert "EqualTo(source,hb)" in get_scan_detail(
        buyers.buyer_segments(spark, sample.path), "PushedFilters"
    )


@pytest.mark.parametrize(
    "job",
    [
        highlights.top_products,
        highlights.newest_reviews,
        highlights.most_helpful_reviews,
        complaints.complaint_terms,
    ],
)
def test_top_n_jobs_apply_partial_limit_before_shuffle(spark, sample, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(job(spark, sample.path))
    )


def test_lookup_join_splits_skewed_key_between_aggregations_on_same_key(spark):
    skewed_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    )
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        skewed_key, F.xxhash64("id").alias("value")
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with settings(spark, NO_BROADCAST_CONF | skew_join_conf):
        result_df = (
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .max("value", "count")
        )
        assert len(result_df.collect()) == 1000
    assert "skew=true" in get_physical_plan(result_df)


def test_lookup_of_200_products_scans_small_fraction_of_large_rating_table(
    spark, tmp_path
):
    copies_table = RatingTables(spark, str(tmp_path))._copies
    num_rows = 3_000_000
    key_exprs = [
        "unhex(sha2(string(id), 256)) AS review_id",
        "'hb' AS source",
        "string(id DIV 10) AS product_key",
    ]
    copies_table.upsert(spark.range(num_rows).selectExpr(*key_exprs))
    matching_df = copies_table.read_matching(
        spark.range(0, num_rows, num_rows // 200).selectExpr(*key_exprs)
    )
    assert (
        count_scanned_rows(matching_df) < num_rows / 10 and matching_df.count() == 2000
    )
    assert (
        len({file.rpartition("/")[0] for file in copies_table.read().inputFiles()}) > 8
    )


def count_text_shuffles(df):
    exchange_inputs = re.findall(
        r"^\(\d+\) \w*Exchange\nInput (.*)$",
        get_physical_plan(df, "formatted"),
        re.MULTILINE,
    )
    return sum(
        "comment" in columns or "valueWithExtremumOrdering" in columns
        for columns in exchange_inputs
    )


def test_dedup_shuffles_review_text_once(spark, sample, monkeypatch):
    monkeypatch.setattr(maintenance, "publish", lambda df, *_args: df)
    assert count_text_shuffles(maintenance.store_dedup(spark, sample.path)) == 1


def test_export_row_numbering_does_not_shuffle_review_text(spark, sample):
    assert count_text_shuffles(exchange.store_export(spark, sample.path)) == 0


def test_explode_range_distributes_large_range_across_partitions(spark):
    single_row_df = spark.range(1)
    rows_per_task = 250_000
    pages_df = explode_range(
        single_row_df,
        "page",
        F.lit(1),
        F.lit(rows_per_task * get_task_slots(single_row_df)),
        keys=["id"],
    )
    partition_sizes = [
        row["count"]
        for row in pages_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 2 * rows_per_task
