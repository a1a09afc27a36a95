"""Collection repair jobs: refetch pages, override cutoffs manually, and replay stored runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.collection.crawl import Crawl
from shelftalk.collection.ingest import ingest, summarize_attempt
from shelftalk.collection.replay import replay_runs
from shelftalk.collection.runs import (
    DEFAULT_CUTOFF,
    cutoff_entries,
    feed_cutoffs,
    cutoff_or_default,
)
from shelftalk.functions.text import digest
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ordering import with_row_numbers
from shelftalk.operators.partitions import union_all
from shelftalk.records import select_with_derived
from shelftalk.schemas import LINEAGE_KEY, PAGE_KEY, RECORD_COLUMNS
from shelftalk.sites.base import LISTING, PRODUCT_PAGE, REVIEWS
from shelftalk.sources.dataset import Dataset, open_with_writable_store
from shelftalk.sources.store import ReviewStore
from shelftalk.workspace import Workspace

# Default date from which each site is collected again.
DEFAULT_REWIND_DATES = {
    "hb": "2022-12-21",
    "az": DEFAULT_CUTOFF,
    "n11": "2022-12-22",
    "ty": DEFAULT_CUTOFF,
}


def refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URLs that fail a pending run, prioritized by the number of new reviews blocked in that run."""
    with Workspace(spark) as workspace:
        crawl = Crawl(Dataset(spark, data_dir), workspace=workspace)
        pages_by_kind = {
            LISTING: crawl.listing_pages,
            PRODUCT_PAGE: crawl.products,
            REVIEWS: crawl.review_pages(),
        }
        required_pages = union_all(
            pages.select(*PAGE_KEY, F.lit(kind).alias("kind"))
            for kind, pages in pages_by_kind.items()
        )
        fatal_rejects = (
            crawl.rejects()
            .filter("fails_run")
            .select(*PAGE_KEY, "source", "reason")
            .distinct()
        )
        blocking_urls = lookup_join(required_pages, fatal_rejects, PAGE_KEY).groupBy(
            *PAGE_KEY, "source"
        )
        blocking_urls = workspace.keep(
            blocking_urls.agg(
                F.min("kind").alias("kind"), F.min("reason").alias("reason")
            ),
            "urls",
        )

        blocked_review_counts = (
            crawl.reviews_after(crawl.outcomes().filter(~F.col("succeeds")))
            .groupBy("run_id")
            .count()
        )
        run_stats = blocking_urls.groupBy("run_id").agg(
            F.count("*").alias("blocking_urls")
        )
        run_stats = run_stats.join(
            blocked_review_counts.toDF("run_id", "held_reviews"), "run_id", "left"
        ).fillna(0)
        queue = lookup_join(blocking_urls, run_stats, ["run_id"]).withColumn(
            "patience", -F.col("held_reviews")
        )
        return with_row_numbers(
            queue, "place", keys=[], order=["patience", *PAGE_KEY]
        ).drop("patience")


def _set_site_cutoffs(dataset: Dataset, dates: Mapping[str, str]) -> None:
    site_dates = dataset.spark.createDataFrame(
        list(dates.items()), "source string, cutoff string"
    )
    dataset.store.set_cutoffs(
        dataset.feeds.join(F.broadcast(site_dates), "source")
    )  # Safe to broadcast: one row per site


def cutoff_rewind(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    dates: Mapping[str, str] = DEFAULT_REWIND_DATES,
) -> DataFrame:
    """Override cutoffs per site, ingest from those dates, and report how many added rows were already stored."""
    dataset = open_with_writable_store(spark, data_dir, store_dir, inherit_reviews=True)

    def read_cutoffs(name: str) -> DataFrame:
        return feed_cutoffs(dataset.store.checkpoints()).select(
            "feed_id", F.col("cutoff").alias(name)
        )

    original_cutoffs = read_cutoffs("cutoff_before")
    existing_ids = select_with_derived(dataset.store.reviews(), "review_id").distinct()
    _set_site_cutoffs(dataset, dates)
    rewound_cutoffs = read_cutoffs("cutoff_set")

    attempt = ingest(Dataset(spark, data_dir, dataset.store.root))
    added_reviews = select_with_derived(
        dataset.store.reviews_with_feed().filter(F.col("attempt") == attempt),
        "review_id",
        "feed_id",
    )
    duplicate_counts = (
        lookup_join(added_reviews, existing_ids, ["review_id"], "left_semi")
        .groupBy("feed_id")
        .count()
    )
    return (
        summarize_attempt(dataset, attempt)
        .join(original_cutoffs, "feed_id", "left")
        .join(rewound_cutoffs, "feed_id", "left")
        .join(duplicate_counts, "feed_id", "left")
        .select(
            "feed_id",
            "source",
            *(
                cutoff_or_default(name).alias(name)
                for name in ("cutoff_before", "cutoff_set")
            ),
            F.col("cutoff").alias("cutoff_after"),
            "runs_committed",
            "rows_added",
            F.zeroifnull("count").alias("rows_again"),
        )
    )


def cutoff_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    dates: Mapping[str, str] = DEFAULT_REWIND_DATES,
) -> DataFrame:
    """Override cutoffs, ingest, and replay the new runs; return each feed's cutoff history.

    Each entry includes its run's ``review_count``. The replay looks up each run's cutoff in the same history.
    """
    dataset = open_with_writable_store(spark, data_dir, store_dir, inherit_reviews=True)
    _set_site_cutoffs(dataset, dates)
    replay_runs(dataset, dataset.store.checkpoints(ingest(dataset)))
    return get_cutoff_history(dataset.store)


def get_cutoff_history(store: ReviewStore) -> DataFrame:
    """Return the store's :func:`cutoff_entries` with each run's ``review_count`` (0 for manual overrides)."""
    review_counts = (
        store.run_sizes()
        .groupBy("run_id")
        .agg(F.sum("stored_rows").alias("review_count"))
    )
    entries = cutoff_entries(store.checkpoints())
    return (
        lookup_join(entries, review_counts, ["run_id"], "left")
        .select(*entries.columns, "review_count")
        .fillna(0, "review_count")
    )


def run_replay(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay all committed runs from their retained captures and report the row changes per run."""
    dataset = open_with_writable_store(spark, data_dir, store_dir, inherit_reviews=True)

    def compute_row_hashes(name: str) -> DataFrame:
        return dataset.store.reviews().select(
            *LINEAGE_KEY, digest(*map(F.col, RECORD_COLUMNS)).alias(name)
        )

    hashes_before = compute_row_hashes("before")
    attempt = replay_runs(dataset, dataset.runs)
    changes = (
        hashes_before.join(compute_row_hashes("after"), LINEAGE_KEY, "full")
        .groupBy("run_id")
        .agg(
            F.count("before").alias("rows_before"),
            F.count("after").alias("rows_after"),
            F.count_if(F.isnull("before")).alias("added"),
            F.count_if(F.isnull("after")).alias("removed"),
            F.count_if(F.col("before") != F.col("after")).alias("changed"),
        )
    )
    outcome = F.when(F.col("attempt") == attempt, "replayed").otherwise("kept")
    committed_runs = dataset.runs.join(dataset.store.marks(), "run_id").select(
        "run_id", "source", outcome.alias("outcome")
    )
    return committed_runs.join(changes, "run_id", "left").fillna(0)
