"""Streaming jobs over fetch attempts, which may arrive late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelftalk.collection.responses import (
    body_chars,
    first_answers,
    is_response_candidate,
    is_failure,
)
from shelftalk.operators.joins import lookup_join
from shelftalk.schemas import PAGE_KEY
from shelftalk.sources.keyed_table import KeyedTable
from shelftalk.streaming.job import StreamJob

BLOCKING_STATUSES = (403, 429)
RESPONSES_SCHEMA = "run_id bigint, url string, capture_id bigint, http_status int, fetched_at timestamp, body_chars bigint"
_ERROR_RATES_SCHEMA = "source string, window_start timestamp, attempts bigint, failures bigint, blocked bigint, failure_rate double"
_FAILURES_SCHEMA = (
    "run_id bigint, capture_id bigint, source string, url string, fetched_at timestamp"
)
_OUTAGES_SCHEMA = "run_id bigint, started_at timestamp, source string, ended_at timestamp, failures bigint, url_count bigint"


def select_response_candidates(
    attempts: DataFrame, or_else: Column | bool = False
) -> DataFrame:
    """Return attempts that are response candidates or match ``or_else``, adding ``body_chars`` if it is missing."""
    with_body_chars = (
        attempts
        if "body_chars" in attempts.columns
        else attempts.withColumn("body_chars", body_chars())
    )
    return with_body_chars.filter(is_response_candidate() | or_else)


class ResponseTracker(StreamJob):
    """Maintains one response per run and URL. An earlier attempt that arrives late replaces the existing row.

    The input must have either ``body`` or its length as ``body_chars``. State is never evicted; for a
    long-running job, see :class:`shelftalk.streaming.responses.EvictingResponseTracker`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._responses = KeyedTable(
            spark, f"{folder}/responses", RESPONSES_SCHEMA, PAGE_KEY
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        candidates = select_response_candidates(stream).select(
            *PAGE_KEY, "capture_id", "http_status", "fetched_at", "body_chars"
        )
        return self._responses.stream_writer(first_answers(candidates))

    def result(self) -> DataFrame:
        return self._responses.read()


class ErrorRateTracker(StreamJob):
    """Counts failed and blocked attempts per site in one-hour windows that slide every 15 minutes.

    By default all late attempts are counted, so state is unbounded. A ``max_lateness`` such as
    ``"2 days"`` sets a watermark, which lets Spark evict older state and drop attempts that arrive later than that.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ):
        super().__init__(spark, folder)
        self._max_lateness = max_lateness
        self._rates = KeyedTable(
            spark, f"{folder}/rates", _ERROR_RATES_SCHEMA, ["source", "window_start"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        attempts = stream.select("capture_id", "source", "http_status", "fetched_at")
        if self._max_lateness:
            attempts = attempts.withWatermark("fetched_at", self._max_lateness)
        rates = (
            attempts.dropDuplicates(["capture_id", "fetched_at"])
            .groupBy("source", F.window("fetched_at", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(is_failure()).alias("failures"),
                F.count_if(F.col("http_status").isin(*BLOCKING_STATUSES)).alias(
                    "blocked"
                ),
            )
            .select(
                "source",
                F.col("window.start").alias("window_start"),
                "attempts",
                "failures",
                "blocked",
            )
            .withColumn("failure_rate", F.col("failures") / F.col("attempts"))
        )
        return self._rates.stream_writer(rates)

    def result(self) -> DataFrame:
        return self._rates.read()


def sessionize_failures(
    failures: DataFrame, gap_seconds: int, min_failures: int
) -> DataFrame:
    """Sessionize each run's deduplicated failures and return the sessions with at least ``min_failures``.

    A gap of more than ``gap_seconds`` starts a new session. Such a gap cannot fit inside a time slot of that length,
    so session boundaries are computed over a run's slots, which are few regardless of how many requests failed.
    """
    failures_with_slot = failures.withColumn(
        "slot", F.floor(F.unix_seconds("fetched_at") / gap_seconds)
    )
    run_window = Window.partitionBy("run_id").orderBy("slot")
    gap = F.col("first_at") - F.lag("last_at").over(run_window)
    is_session_start = gap.isNull() | (
        gap > F.make_dt_interval(secs=F.lit(gap_seconds))
    )
    slots = (
        failures_with_slot.groupBy("run_id", "slot")
        .agg(
            F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at")
        )
        .withColumn("opened_at", F.when(is_session_start, F.col("first_at")))
        .select(
            "run_id", "slot", F.max("opened_at").over(run_window).alias("started_at")
        )
    )
    return (
        lookup_join(failures_with_slot, slots, ["run_id", "slot"])
        .groupBy("run_id", "started_at", "source")
        .agg(
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_distinct("url").alias("url_count"),
        )
        .filter(F.col("failures") >= min_failures)
    )


class OutageDetector(StreamJob):
    """Detects outages: periods in which a run's requests to a site failed. A late failure may merge two outages.

    Session windows would require a watermark and would process a whole run in one task. Instead, each batch is
    upserted into a failures table, and outages are recomputed for the affected runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 60,
        min_failures: int = 3,
        buckets: int | None = None,
    ):
        super().__init__(spark, folder)
        self._gap_seconds = gap_seconds
        self._min_failures = min_failures
        bucketing = {"buckets": buckets, "bucket_keys": ["run_id"]}
        self._failures = KeyedTable(
            spark,
            f"{folder}/failures",
            _FAILURES_SCHEMA,
            ["run_id", "capture_id"],
            **bucketing,
        )
        # Outages only grow and merge, so replacing all of a run's rows never leaves a stale row.
        self._spells = KeyedTable(
            spark, f"{folder}/spells", _OUTAGES_SCHEMA, ["run_id"], **bucketing
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        failures = stream.filter(is_failure()).select(
            "run_id", "capture_id", "source", "url", "fetched_at"
        )
        return failures.writeStream.foreachBatch(self._add)

    def _add(self, failures: DataFrame, _batch_id: int) -> None:
        upserted = self._failures.upsert(failures.distinct())
        run_failures = self._failures.read_matching(upserted)
        self._spells.upsert(
            sessionize_failures(run_failures, self._gap_seconds, self._min_failures)
        )

    def result(self) -> DataFrame:
        return self._spells.read()
