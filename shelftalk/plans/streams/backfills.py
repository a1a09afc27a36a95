"""Backfills that replay a full table through a streaming job, stopping and resuming the job between batches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftalk.collection.responses import body_chars
from shelftalk.collection.runs import pending_runs
from shelftalk.sources.captures import CaptureTable, filter_captures_by_runs
from shelftalk.sources.dataset import Dataset, open_with_writable_store
from shelftalk.sources.ratings import select_rating_inputs
from shelftalk.streaming.fetches import (
    ErrorRateTracker,
    OutageDetector,
    ResponseTracker,
)
from shelftalk.streaming.job import REPLAY_BATCHES
from shelftalk.streaming.responses import EvictingResponseTracker, union_run_completions
from shelftalk.streaming.reviews import LowStarAlerts, RatingBackfill, RunCollector
from shelftalk.workspace import Workspace, generate_output_path


def ingest_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest all sites from a stream of runs and return the appended rows.

    Unindexed captures of the pending runs are indexed once up front to avoid a full scan in every micro-batch.
    """
    dataset = open_with_writable_store(
        spark, data_dir, store_dir, inherit_reviews=False
    )
    batch_no = F.ntile(REPLAY_BATCHES).over(
        Window.partitionBy("feed_id").orderBy("run_id")
    )
    with Workspace(spark) as workspace:
        if not dataset.capture_table():
            indexed_captures = CaptureTable(spark, workspace.path("captures"))
            indexed_captures.add(
                filter_captures_by_runs(
                    dataset.captures,
                    pending_runs(dataset.runs, dataset.store.checkpoints()),
                )
            )
            dataset = dataset.using(captures=indexed_captures)
        return RunCollector(dataset).replay(dataset.runs, batch_no)


def stream_first_success(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the response for each run and URL, updated incrementally as fetch attempts arrive out of order."""
    dataset = Dataset(spark, data_dir)
    job = ResponseTracker(spark, output_dir or generate_output_path(spark, "responses"))
    return job.replay(
        dataset.captures.withColumn("body_chars", body_chars()).drop("body")
    )


def stream_settled_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the response for each run and URL, using a stream that evicts the state of completed runs."""
    dataset = Dataset(spark, data_dir)
    job = EvictingResponseTracker(
        spark, output_dir or generate_output_path(spark, "responses")
    )
    return job.replay(
        union_run_completions(
            dataset.captures.withColumn("body_chars", body_chars()).drop("body"),
            dataset.runs,
        )
    )


def stream_fetch_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each site's error and block rates over one-hour windows that slide every 15 minutes."""
    dataset = Dataset(spark, data_dir)
    job = ErrorRateTracker(
        spark, output_dir or generate_output_path(spark, "error-rates")
    )
    return job.replay(dataset.captures.drop("body"))


def stream_outages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect each run's outages: sequences of at least three failures, at most one minute apart."""
    dataset = Dataset(spark, data_dir)
    job = OutageDetector(spark, output_dir or generate_output_path(spark, "outages"))
    return job.replay(dataset.captures.drop("body"))


def stream_low_star_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per one- or two-star hb review, deduplicated across pages."""
    dataset = Dataset(spark, data_dir)
    job = LowStarAlerts(spark, output_dir or generate_output_path(spark, "alerts"))
    return job.replay(dataset.captures.filter(job.page_type.matches()))


def stream_product_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each product's rating, updated incrementally as the store's rows arrive in any order."""
    dataset = Dataset(spark, data_dir)
    job = RatingBackfill(
        dataset.store, output_dir or generate_output_path(spark, "live-ratings")
    )
    return job.replay(select_rating_inputs(dataset.store.written_rows(), "attempt"))
