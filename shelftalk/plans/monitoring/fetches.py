"""Fetch metrics. Response bodies are reduced to a length or a digest during the scan, or not read at all."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftalk.collection.responses import (
    HTTP_OK,
    body,
    body_chars,
    first_answers,
    is_response_candidate,
)
from shelftalk.functions.dates import to_utc_date
from shelftalk.functions.text import digest
from shelftalk.operators.joins import lookup_join
from shelftalk.schemas import PAGE_KEY
from shelftalk.sources.dataset import Dataset


def select_responses(captures: DataFrame) -> DataFrame:
    """Return the attempt count, first successful response (if any) and number of prior failures per run and URL."""
    capture_id = F.col("capture_id")
    responses = captures.filter(is_response_candidate()).select(
        *PAGE_KEY, capture_id, "http_status", body_chars().alias("body_chars")
    )
    attempts = captures.select(*PAGE_KEY, capture_id.alias("attempt_id")).distinct()
    response_cols = ["capture_id", "http_status", "body_chars"]
    return (
        lookup_join(attempts, first_answers(responses), PAGE_KEY, "left")
        .groupBy(*PAGE_KEY, *response_cols)
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(capture_id.isNull() | (F.col("attempt_id") < capture_id)).alias(
                "failed_before"
            ),
        )
        .select(*PAGE_KEY, "attempts", "failed_before", *response_cols)
    )


def first_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first successful attempt and the number of prior failures for each run and URL."""
    return select_responses(Dataset(spark, data_dir).captures)


def compute_daily_reliability(captures: DataFrame) -> DataFrame:
    """Count pages fetched on the first try, after retries or never, per site, page kind and UTC day."""
    status = F.col("http_status")
    pages = (
        captures.drop("body")
        .distinct()
        .groupBy(*PAGE_KEY, "source", "kind")
        .agg(
            to_utc_date(F.min("fetched_at")).alias("fetch_day"),
            F.min("capture_id").alias("first_id"),
            F.min(F.when(is_response_candidate(), F.col("capture_id"))).alias(
                "response_id"
            ),
            F.count("*").alias("attempts"),
            F.count_if(status.isNull()).alias("transport_errors"),
            F.count_if(status != HTTP_OK).alias("http_errors"),
        )
    )
    response_id = F.col("response_id")
    return pages.groupBy("source", "kind", "fetch_day").agg(
        F.count("*").alias("page_count"),
        F.count_if(response_id == F.col("first_id")).alias("first_try"),
        F.count_if(response_id > F.col("first_id")).alias("after_retry"),
        F.count_if(response_id.isNull()).alias("unanswered"),
        *(
            F.sum(name).alias(name)
            for name in ("attempts", "transport_errors", "http_errors")
        ),
    )


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many pages were fetched on the first try, after retries or never, per site, page kind and day."""
    return compute_daily_reliability(Dataset(spark, data_dir).captures)


def count_page_changes(captures: DataFrame, runs: DataFrame) -> DataFrame:
    """Count responses that are new, unchanged or changed since the feed last fetched them, per run and page kind."""
    responses = captures.filter(is_response_candidate()).select(
        *PAGE_KEY, "capture_id", "kind", digest(body()).alias("content")
    )
    # A URL has at most one response per run, so each window partition is bounded by the feed's run count.
    previous_digest = F.lag("content").over(
        Window.partitionBy("feed_id", "url").orderBy("run_id")
    )
    is_unchanged = F.col("same")
    return (
        lookup_join(
            first_answers(responses), runs.select("run_id", "feed_id"), ["run_id"]
        )
        .withColumn("same", previous_digest == F.col("content"))
        .groupBy("run_id", "kind", "feed_id")
        .agg(
            F.count_if(is_unchanged.isNull()).alias("first_seen"),
            F.count_if(is_unchanged).alias("unchanged"),
            F.count_if(~is_unchanged).alias("changed"),
        )
    )


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many pages changed since their feed last fetched them, to help tune crawl frequency."""
    dataset = Dataset(spark, data_dir)
    return count_page_changes(dataset.captures, dataset.runs)
