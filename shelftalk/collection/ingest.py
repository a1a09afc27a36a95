"""Append the new reviews of pending runs to the store and advance their feeds' cutoffs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk.collection.crawl import Crawl, IncrementalCrawl
from shelftalk.collection.policy import STANDARD, CollectionPolicy
from shelftalk.collection.runs import feed_cutoffs, cutoff_or_default, pending_runs
from shelftalk.sites import SITE_CODES
from shelftalk.sources.dataset import Dataset
from shelftalk.sources.store import ReviewStore
from shelftalk.workspace import Workspace


def stage(
    crawl: Crawl, store: ReviewStore, attempt: int, policy: CollectionPolicy = STANDARD
) -> DataFrame:
    """Quarantine an attempt's rejects, stage its new reviews, and return the checkpoints to commit."""
    store.quarantine(attempt, crawl.rejects(policy))
    store.append(attempt, crawl.new_reviews(policy))
    successful_runs = crawl.outcomes(policy).filter("succeeds")
    return successful_runs.select(
        "run_id", "feed_id", F.col("next_cutoff").alias("cutoff")
    )


def ingest(
    data: Dataset,
    sites: Iterable[str] = SITE_CODES,
    policy: CollectionPolicy = STANDARD,
) -> int:
    """Ingest the selected sites' pending runs into ``data.store`` and return the attempt number.

    Checkpoints are written last, so the job is safe to rerun after an interruption at any point. A failed run
    stores no reviews and is retried by subsequent calls until a later run of its feed is committed.
    """
    store = data.store
    attempt = store.begin()
    with Workspace(data.spark) as workspace:
        crawl = IncrementalCrawl(data, sites, workspace)
        if not crawl.runs.isEmpty():
            store.commit(attempt, stage(crawl, store, attempt, policy))
    return attempt


def summarize_attempt(
    data: Dataset, attempt: int, sites: Iterable[str] = SITE_CODES
) -> DataFrame:
    """Return per-feed metrics for the store's latest attempt on these sites, derived from the persisted state."""
    checkpoints = data.store.checkpoints()
    is_current_attempt = F.col("attempt") == attempt
    attempted_counts = (
        pending_runs(
            data.runs.filter(F.col("source").isin(*sites)),
            checkpoints.filter(~is_current_attempt),
        )
        .groupBy("feed_id")
        .agg(F.count("*").alias("runs_tried"))
    )
    stored_counts = (
        data.store.run_sizes()
        .groupBy("feed_id")
        .agg(
            F.count_if(is_current_attempt).alias("runs_committed"),
            F.sum(F.when(is_current_attempt, F.col("stored_rows"))).alias("rows_added"),
            F.sum("stored_rows").alias("rows_after"),
        )
    )
    return (
        data.feeds.join(attempted_counts, "feed_id", "left")
        .join(stored_counts, "feed_id", "left")
        .join(feed_cutoffs(checkpoints), "feed_id", "left")
        .fillna(0)
        .select(
            "feed_id",
            "source",
            "runs_committed",
            (F.col("runs_tried") - F.col("runs_committed")).alias("runs_failed"),
            (F.col("rows_after") - F.col("rows_added")).alias("rows_before"),
            "rows_added",
            "rows_after",
            cutoff_or_default("cutoff").alias("cutoff"),
        )
    )
