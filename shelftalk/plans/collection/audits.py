"""Collection audits: count reconciliation, missed, late-arriving and deleted reviews, and fetch efficiency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.collection.crawl import Crawl
from shelftalk.collection.policy import ALLOW_REJECTS, LOSSLESS, STANDARD
from shelftalk.operators.groups import first_per_key, last_per_key
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.partitions import union_all
from shelftalk.records import select_with_derived
from shelftalk.schemas import ENTRY, LINEAGE_KEY, PAGE_KEY, PRODUCT_KEY, REVIEW_PAGE_KEY
from shelftalk.sites.base import REVIEWS
from shelftalk.sources.captures import filter_captures_by_runs
from shelftalk.sources.dataset import Dataset
from shelftalk.workspace import Workspace, materialize


def review_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each hb entry's declared review count with the reviews parsed from its variants' pages."""
    crawl = Crawl(Dataset(spark, data_dir), ["hb"])
    entries_df = crawl.products.groupBy(*ENTRY).agg(
        F.count("*").alias("variant_count"), F.max("review_count").alias("declared")
    )
    review_counts_df = (
        select_with_derived(crawl.reviews(), *ENTRY, "review_id")
        .groupBy(*ENTRY)
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("review_id").alias("found"),
        )
    )
    found = F.col("found")
    declared = F.col("declared")
    verdict = (
        F.when(found < declared, "short")
        .when(found > declared, "over")
        .otherwise("match")
    )
    return (
        entries_df.join(review_counts_df, ENTRY, "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def missed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews that the lossless policy keeps but the standard policy permanently drops, with the cause.

    The cause is ``skipped_page`` (its page was not read), ``past_cutoff`` (an earlier run advanced the cutoff to or
    past its date) or ``below_old`` (it follows an old review on its page). Both policies share one parse of the captures.
    """
    crawl = Crawl(Dataset(spark, data_dir))
    join_keys = ["review_id", "feed_id"]
    standard_df = select_with_derived(
        crawl.new_reviews(STANDARD), *join_keys
    ).distinct()
    lossless_df = select_with_derived(
        crawl.new_reviews(LOSSLESS), *join_keys, *LINEAGE_KEY, "source", "review_date"
    )
    missed_df = lookup_join(lossless_df, standard_df, join_keys, "left_anti")
    cause = (
        F.when(~F.col("is_read").eqNullSafe(True), "skipped_page")
        .when(F.col("review_date") <= F.col("cutoff"), "past_cutoff")
        .otherwise("below_old")
    )
    return (
        lookup_join(
            missed_df, crawl.outcomes(STANDARD).select("run_id", "cutoff"), ["run_id"]
        )
        .join(
            crawl.review_pages(STANDARD).select(*REVIEW_PAGE_KEY, "is_read"),
            REVIEW_PAGE_KEY,
            "left",
        )
        .select(*LINEAGE_KEY, "feed_id", "source", "review_date", cause.alias("cause"))
    )


def late_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return captured but unstored reviews dated on or before their feed's cutoff, which no run will ingest."""
    dataset = Dataset(spark, data_dir)
    crawl = Crawl(dataset)
    late_df = (
        lookup_join(crawl.reviews(), crawl.runs.select("run_id", "cutoff"), ["run_id"])
        .withColumn("days_behind", F.datediff("cutoff", "review_date"))
        .filter(F.col("days_behind") >= 0)
    )
    output_cols = [
        *LINEAGE_KEY,
        "feed_id",
        "source",
        "product_key",
        "review_date",
        "days_behind",
    ]
    first_seen_df = first_per_key(
        select_with_derived(late_df, "review_id", *output_cols),
        ["review_id"],
        LINEAGE_KEY,
    )
    stored_ids_df = select_with_derived(dataset.store.reviews(), "review_id").distinct()
    return first_seen_df.join(stored_ids_df, "review_id", "left_anti").select(
        *output_cols
    )


def vanished_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored reviews that are missing from a feed's latest complete snapshot of their product.

    A snapshot is a pending run that the lossless policy would commit. The append-only store would keep counting
    these reviews even though they were deleted or edited.
    """
    dataset = Dataset(spark, data_dir)
    review_keys = ["feed_id", "review_id"]
    with Workspace(spark) as workspace:
        crawl = Crawl(dataset, workspace=workspace)
        observed_df = lookup_join(
            crawl.reviews(LOSSLESS),
            crawl.outcomes(LOSSLESS).filter("succeeds"),
            ["run_id"],
            "left_semi",
        )
        grouped_reviews = select_with_derived(
            observed_df, *review_keys, *PRODUCT_KEY, "run_id"
        ).groupBy(*review_keys, *PRODUCT_KEY)
        last_seen_df = materialize(
            grouped_reviews.agg(F.max("run_id").alias("seen_run_id")), "sightings"
        )
    latest_snapshots_df = last_seen_df.groupBy("feed_id", *PRODUCT_KEY).agg(
        F.max("seen_run_id").alias("look_run_id")
    )
    output_cols = [*LINEAGE_KEY, "feed_id", *PRODUCT_KEY, "review_date", "stars"]
    stored_df = last_per_key(
        select_with_derived(
            dataset.store.reviews_with_feed(), "review_id", *output_cols
        ),
        review_keys,
        LINEAGE_KEY,
    )
    return (
        lookup_join(
            stored_df.join(last_seen_df.drop(*PRODUCT_KEY), review_keys, "left"),
            latest_snapshots_df,
            ["feed_id", *PRODUCT_KEY],
        )
        .filter(~F.col("seen_run_id").eqNullSafe(F.col("look_run_id")))
        .select(
            *output_cols,
            "look_run_id",
            F.coalesce("seen_run_id", "run_id").alias("last_seen_run_id")
        )
    )


def fetch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the review URLs that each pending run fetched, and how many were needed or yielded new reviews."""
    dataset = Dataset(spark, data_dir)
    crawl = Crawl(dataset)
    runs_df = crawl.runs.select("run_id", "source")
    true_lit = F.lit(True)
    url_events_df = union_all(
        [
            filter_captures_by_runs(dataset.captures, runs_df).select(
                *PAGE_KEY, "capture_id", "kind"
            ),
            crawl.review_pages().select(*PAGE_KEY, true_lit.alias("needed")),
            crawl.new_reviews(ALLOW_REJECTS).select(*PAGE_KEY, true_lit.alias("kept")),
        ]
    )
    url_stats_df = url_events_df.groupBy(*PAGE_KEY).agg(
        F.count_distinct("capture_id").alias("attempts"),
        F.bool_or(F.col("kind") == REVIEWS).alias("fetched"),
        F.bool_or("needed").alias("needed"),
        F.count("kept").alias("new_reviews"),
    )
    is_fetched = F.col("fetched")
    run_totals_df = url_stats_df.groupBy("run_id").agg(
        F.sum("attempts").alias("attempts"),
        F.count_if(is_fetched).alias("review_urls"),
        F.count_if(is_fetched & F.col("needed")).alias("needed_urls"),
        F.count_if(is_fetched & (F.col("new_reviews") > 0)).alias("useful_urls"),
        F.sum("new_reviews").alias("new_reviews"),
    )
    return runs_df.join(run_totals_df, "run_id", "left").fillna(0)
