"""Ingestion jobs. Each initializes its own store from the input tables and reports on the data it wrote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.collection.crawl import Crawl, IncrementalCrawl
from shelftalk.collection.ingest import ingest, stage, summarize_attempt
from shelftalk.collection.policy import (
    ALLOW_REJECTS,
    LOSSLESS,
    STANDARD,
    CollectionPolicy,
)
from shelftalk.records import select_with_derived
from shelftalk.schemas import DATED_REVIEW_COLUMNS
from shelftalk.sites import SITE_CODES, resolve_sites
from shelftalk.sources.dataset import Dataset, open_with_writable_store
from shelftalk.sources.store import ReviewStore
from shelftalk.workspace import Workspace, generate_output_path


def _collect(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    sites: Sequence[str],
    policy: CollectionPolicy = STANDARD,
) -> DataFrame:
    dataset = open_with_writable_store(
        spark, data_dir, store_dir, inherit_reviews=False
    )
    attempt = ingest(dataset, sites, policy)
    return select_with_derived(dataset.store.reviews(attempt), *DATED_REVIEW_COLUMNS)


def hb_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the new hb reviews, advance each feed's cutoff, and return the appended rows."""
    return _collect(spark, data_dir, store_dir, ["hb"])


def az_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the new az reviews, advance each feed's cutoff, and return the appended rows."""
    return _collect(spark, data_dir, store_dir, ["az"])


def n11_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the new n11 reviews, advance each feed's cutoff, and return the appended rows."""
    return _collect(spark, data_dir, store_dir, ["n11"])


def ty_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store the new ty reviews, advance each feed's cutoff, and return the appended rows."""
    return _collect(spark, data_dir, store_dir, ["ty"])


def ingest_lossless(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest all sites without dropping same-day reviews, reviews listed after an old one, or skipped pages."""
    return _collect(spark, data_dir, store_dir, SITE_CODES, LOSSLESS)


def ingest_allow_rejects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest all sites, quarantining invalid pages and reviews instead of failing their runs."""
    return _collect(spark, data_dir, store_dir, SITE_CODES, ALLOW_REJECTS)


def ingest_all_sites(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    sites: Sequence[str] = SITE_CODES,
) -> DataFrame:
    """Ingest the given sites on top of the existing reviews and return each feed's counts and new cutoff."""
    site_codes = [site.code for site in resolve_sites(sites)]
    dataset = open_with_writable_store(spark, data_dir, store_dir, inherit_reviews=True)
    return summarize_attempt(dataset, ingest(dataset, site_codes), site_codes)


def ingest_first_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill every feed's full captured history into an empty store and return a per-feed summary."""
    dataset = Dataset(
        spark, data_dir, store_dir or generate_output_path(spark, "store")
    )
    summary_df = summarize_attempt(dataset, ingest(dataset)).withColumnRenamed(
        "rows_after", "rows_stored"
    )
    date_ranges_df = (
        select_with_derived(dataset.store.reviews_with_feed(), "feed_id", "review_date")
        .groupBy("feed_id")
        .agg(
            F.min("review_date").alias("first_review_date"),
            F.max("review_date").alias("last_review_date"),
        )
    )
    count_cols = ["runs_committed", "runs_failed", "rows_stored"]
    return summary_df.join(date_ranges_df, "feed_id", "left").select(
        "feed_id",
        "source",
        *count_cols,
        "first_review_date",
        "last_review_date",
        "cutoff"
    )


def ingest_restart(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Simulate a crash between writing reviews and checkpoints, restart, and return all stored reviews."""
    interrupted_dataset = open_with_writable_store(
        spark, data_dir, store_dir, inherit_reviews=True
    )
    with Workspace(spark) as workspace:
        stage(
            IncrementalCrawl(interrupted_dataset, workspace=workspace),
            interrupted_dataset.store,
            interrupted_dataset.store.begin(),
        )
    restarted_dataset = Dataset(spark, data_dir, interrupted_dataset.store.root)
    ingest(restarted_dataset)
    return restarted_dataset.store.reviews()


def ingest_rejects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the rejected records of pending runs, flagging those that fail their run."""
    store = ReviewStore(spark, store_dir or generate_output_path(spark, "quarantine"))
    store.quarantine(store.begin(), Crawl(Dataset(spark, data_dir)).rejects())
    return store.rejects().drop("attempt")


def cutoff_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion: report whether each pending run would succeed, and its cutoff before and after."""
    return Crawl(Dataset(spark, data_dir)).outcomes()
