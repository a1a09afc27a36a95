"""Tests for streaming jobs with late, duplicate and replayed input. Each batch runs in a newly started query."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelftalk import schemas
from shelftalk.plans.sql import get_job_sql
from shelftalk.plans.streams import backfills
from shelftalk.sources.dataset import Dataset, open_with_writable_store
from shelftalk.sources.keyed_table import KeyedTable
from shelftalk.sources.store import ReviewStore
from shelftalk.streaming.fetches import (
    ErrorRateTracker,
    OutageDetector,
    ResponseTracker,
)
from shelftalk.streaming.job import StreamJob
from shelftalk.streaming.responses import EvictingResponseTracker
from shelftalk.streaming.reviews import LiveRatings, LowStarAlerts, RunCollector
from tests.support.builders import (
    NOON,
    capture,
    make_hb_feed,
    make_hb_page,
    numbered,
    review,
    make_reviews_df,
)
from tests.support.cells import grouped, product
from tests.support.sequential import parse_hb_records, json_object, responses
from tests.support.session import crash_once_after
from tests.support.tables import assert_rows_equal, collect_rows


def feed(job, schema, *batches):
    rows = [
        row | {"arrives": batch_index}
        for batch_index, batch in enumerate(batches)
        for row in batch
    ]
    return collect_rows(
        job.replay(
            job.spark.createDataFrame(rows, f"{schema}, arrives int"), F.col("arrives")
        )
    )


def test_late_arriving_earlier_attempt_replaces_response(spark, tmp_path):
    batches = (
        [capture(5, body="late")],
        [capture(1, 503), capture(3)],
        [capture(5, body="late"), capture(4)],
    )
    (row,) = feed(
        ResponseTracker(spark, str(tmp_path)), schemas.CAPTURES_SCHEMA, *batches
    )
    assert (row["capture_id"], row["body_chars"]) == (3, 0)


def run_and_get_state_sizes(job, monkeypatch, batches):
    """Run the job, assert it matches the batch reference, and return the state row count after each batch."""
    original_start, queries = StreamJob.start, []
    monkeypatch.setattr(
        StreamJob,
        "start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    batches = [[{"closes": False} | row for row in batch] for batch in batches]
    feed(job, f"{schemas.CAPTURES_SCHEMA}, closes boolean", *batches)
    expected = responses(row for batch in batches for row in batch if not row["closes"])
    assert_rows_equal(
        job.result(), [row | {"body_chars": 0} for row in expected.values()]
    )
    return [
        query.lastProgress["stateOperators"][0]["numRowsTotal"] for query in queries
    ]


def test_state_stays_bounded_as_runs_close_and_late_attempts_are_processed(
    spark, tmp_path, monkeypatch
):
    def get_run_ids(day):
        return range(10 * day, 10 * day + 10)

    batches = [
        [
            capture(2**60 + 5, run_id=run_id, url=f"u{page}")
            for run_id in get_run_ids(day)
            for page in range(12)
        ]
        + [{"run_id": run_id, "closes": True} for run_id in get_run_ids(day - 1)]
        for day in range(4)
    ]
    late_rows = [
        capture(2**60 + 4, url="u1"),
        capture(2**60 + 6, url="u2"),
        capture(1, 503, url="u3"),
        batches[0][0],
    ]
    batches.append(
        late_rows + [{"run_id": run_id, "closes": True} for run_id in range(40)]
    )
    job = EvictingResponseTracker(spark, str(tmp_path), pieces=2, most_urls=3)
    assert run_and_get_state_sizes(job, monkeypatch, batches) == [20, 20, 20, 20, 0]


def test_idle_timeout_evicts_run_without_close_event(spark, tmp_path, monkeypatch):
    batches = [[capture(5, run_id=1)], [capture(5, run_id=2)], [capture(7, run_id=1)]]
    job = EvictingResponseTracker(spark, str(tmp_path), idle="1 millisecond")
    assert run_and_get_state_sizes(job, monkeypatch, batches) == [1, 1, 1]


def test_many_runs_share_a_bounded_number_of_state_rows(spark, tmp_path, monkeypatch):
    batches = [
        [capture(run_id, run_id=3 * run_id) for run_id in range(start, start + 400)]
        for start in (0, 400)
    ]
    job = EvictingResponseTracker(spark, str(tmp_path), pieces=1)
    assert run_and_get_state_sizes(job, monkeypatch, batches) == [127, 127]


def test_close_event_evicts_only_its_run_from_shared_state_row(
    spark, tmp_path, monkeypatch
):
    first_batch = [
        capture(1, run_id=1),
        capture(2, run_id=2),
        {"run_id": 1, "closes": True},
    ]
    retries = [capture(3, run_id=1), capture(4, run_id=2)]
    job = EvictingResponseTracker(spark, str(tmp_path), pieces=1, run_groups=1)
    assert run_and_get_state_sizes(job, monkeypatch, [first_batch, retries]) == [1, 1]
    sink_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "responses")
    )
    assert sorted(row.capture_id for row in sink_df.collect()) == [1, 2, 3]


def test_error_rates_deduplicate_captures_and_keep_very_late_rows(spark, tmp_path):
    year = 365 * 86_400
    batches = [capture(1, 429), capture(2, seconds=year)], [
        capture(1, 429),
        capture(3, None, seconds=899),
    ]
    rates = feed(
        ErrorRateTracker(spark, str(tmp_path)), schemas.CAPTURES_SCHEMA, *batches
    )
    early_windows = {
        row["window_start"]: (row["attempts"], row["blocked"])
        for row in rates
        if row["failure_rate"] == 1
    }
    assert early_windows == {
        NOON - timedelta(minutes=offset): (2, 1) for offset in (0, 15, 30, 45)
    }
    assert len(rates) == 8


def test_error_rates_drop_rows_beyond_max_lateness(spark, tmp_path):
    year = 365 * 86_400
    batches = (
        [capture(1, seconds=year)],
        [capture(2, seconds=year)],
        [capture(3), capture(1, seconds=year)],
    )
    rates = feed(
        ErrorRateTracker(spark, str(tmp_path), max_lateness="2 days"),
        schemas.CAPTURES_SCHEMA,
        *batches,
    )
    assert [row["attempts"] for row in rates] == [2, 2, 2, 2]


def test_late_failure_merges_two_outages(spark, tmp_path):
    def make_failures(*offsets):
        return [
            capture(int(seconds), 503, seconds, url=f"u{seconds > 100}")
            for seconds in offsets
        ]

    job = OutageDetector(spark, str(tmp_path))
    assert [
        row["failures"]
        for row in feed(
            job, schemas.CAPTURES_SCHEMA, make_failures(0, 10, 20, 140, 150, 160)
        )
    ] == [3, 3]
    (outage,) = feed(job, schemas.CAPTURES_SCHEMA, make_failures(80, 10, 220.000001))
    assert (outage["started_at"], outage["ended_at"]) == (
        NOON,
        NOON + timedelta(seconds=160),
    )
    assert (outage["failures"], outage["url_count"]) == (7, 2)


def test_duplicate_review_alerts_only_once(spark, tmp_path):
    first_batch = [
        capture(1, body=make_hb_page(3, 3, stars=1)),
        capture(2, body=make_hb_page(4)),
        capture(3, 500, body=make_hb_page(5, stars=1)),
    ]
    second_batch = [capture(4, body=make_hb_page(3, 6, stars=2))]
    alerts = feed(
        LowStarAlerts(spark, str(tmp_path)),
        schemas.CAPTURES_SCHEMA,
        first_batch,
        second_batch,
    )
    assert sorted((row["date"], row["capture_id"], row["stars"]) for row in alerts) == [
        ("2024-01-03", 1, 1),
        ("2024-01-06", 4, 2),
    ]


def test_alerts_cover_every_low_star_review(spark, tables):
    key_columns = ("product_key", "buyer_name", "date", "comment")
    low_star_records = [
        record
        | {
            "product_key": product(row | record)[1],
            "seen": (row["capture_id"], int(record["rating"])),
        }
        for row in tables.rows["captures"]
        if (row["source"], row["kind"], row["http_status"]) == ("hb", "reviews", 200)
        for record in parse_hb_records(json_object(row["body"]) or {}, 2024)
        if record["rating"] in ("1", "2") and record["product_url"] is not None
    ]
    expected = grouped(
        low_star_records, lambda row: tuple(row[name] for name in key_columns)
    )
    for alert in collect_rows(backfills.stream_low_star_alerts(spark, tables.path)):
        occurrences = expected.pop(tuple(alert[name] for name in key_columns))
        assert (alert["capture_id"], alert["stars"]) in {
            row["seen"] for row in occurrences
        }
    assert not expected


def test_live_ratings_use_stars_from_highest_committed_run_id(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path / "store"))
    job = LiveRatings(store, str(tmp_path / "job"))

    def ingest_and_get_ratings(run_id, reviews, *, commit=True):
        attempt = store.begin()
        store.append(
            attempt,
            make_reviews_df(spark, [row | {"run_id": run_id} for row in reviews]),
        )
        if commit:
            store.commit(
                attempt,
                spark.createDataFrame(
                    [(run_id, run_id, None)], schemas.CHECKPOINTS_SCHEMA
                ),
            )
        job.start(store.stream_commits()).awaitTermination()
        return sorted(
            (row.review_count, row.mean_stars) for row in job.result().collect()
        )

    assert ingest_and_get_ratings(5, [review(stars=2), review("other", 3)]) == [
        (1, 2.0),
        (1, 3.0),
    ]
    assert ingest_and_get_ratings(9, [review(stars=4)]) == [(1, 3.0), (1, 4.0)]
    assert ingest_and_get_ratings(7, [review(stars=1)]) == [(1, 3.0), (1, 4.0)]
    assert ingest_and_get_ratings(11, [review(stars=5), review()], commit=False) == [
        (1, 3.0),
        (1, 4.0),
    ]


def test_live_ratings_exclude_reviews_deleted_by_replay(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path / "store"))
    job = LiveRatings(store, str(tmp_path / "job"))

    def refresh_ratings():
        job.start(store.stream_commits()).awaitTermination()
        return {
            row.product_key.split("/")[-1]: (row.review_count, row.mean_stars)
            for row in job.result().collect()
        }

    duplicates = [
        review("copied", run_id, run_id=run_id, buyer_name="same") for run_id in (1, 2)
    ]
    rows = [review("mended", 3, run_id=2), review("gone", run_id=2), *duplicates]
    store.load(
        spark.createDataFrame([(1, 1, None), (2, 1, None)], schemas.CHECKPOINTS_SCHEMA),
        make_reviews_df(spark, rows),
    )
    assert refresh_ratings() == {
        "mended": (1, 3.0),
        "gone": (1, 5.0),
        "copied": (1, 2.0),
    }
    attempt = store.begin()
    store.append(attempt, make_reviews_df(spark, [review("mended", 4, run_id=2)]))
    store.recommit(attempt, spark.createDataFrame([(2,)], "run_id bigint"))
    assert refresh_ratings() == {"mended": (1, 4.0), "copied": (1, 1.0)}


def test_batch_between_append_and_commit_loses_no_reviews(spark, tmp_path):
    input_tables = make_hb_feed(
        tmp_path / "data",
        reviews=numbered([review(stars=1)]),
        checkpoints=[{"run_id": 1, "feed_id": 1}],
    )
    store = open_with_writable_store(
        spark, input_tables.path, str(tmp_path / "store"), inherit_reviews=True
    ).store
    job = LiveRatings(store, str(tmp_path / "job"))

    def refresh_ratings():
        job.start(store.stream_commits()).awaitTermination()
        return [(row.review_count, row.mean_stars) for row in job.result().collect()]

    abandoned_attempt = store.begin()
    attempt = store.begin()
    store.append(
        abandoned_attempt,
        make_reviews_df(spark, [review(run_id=2, comment="never committed")]),
    )
    store.append(
        attempt, make_reviews_df(spark, [review(stars=3, run_id=2, comment="new")])
    )
    assert refresh_ratings() == [(1, 1.0)]
    store.commit(
        attempt, spark.createDataFrame([(2, 1, None)], schemas.CHECKPOINTS_SCHEMA)
    )
    assert refresh_ratings() == [(2, 2.0)]


@pytest.mark.parametrize(
    ("job", "file_count"),
    [
        (backfills.stream_first_success, 1),
        (backfills.stream_outages, 6),
        (backfills.stream_product_rating, 6),
    ],
)
def test_backfill_stops_and_resumes_regardless_of_file_count(
    spark, sample, tmp_path, monkeypatch, job, file_count
):
    for name in ("captures.parquet", "reviews.parquet", "checkpoints.parquet"):
        spark.read.parquet(f"{sample.path}/{name}").repartition(
            file_count
        ).write.parquet(str(tmp_path / name))
    original_start, queries = StreamJob.start, []
    monkeypatch.setattr(
        StreamJob,
        "start",
        lambda *args: queries.append(original_start(*args)) or queries[-1],
    )
    assert_rows_equal(
        job(spark, str(tmp_path), str(tmp_path / "job")), sample.sql(get_job_sql(job))
    )
    assert [query.lastProgress["batchId"] for query in queries] == [0, 1, 2]


def test_batch_upsert_is_idempotent(spark, tmp_path, monkeypatch):
    spark.createDataFrame([capture(1, 503)], schemas.CAPTURES_SCHEMA).write.parquet(
        str(tmp_path / "landing")
    )
    stream_df = spark.readStream.schema(schemas.CAPTURES_SCHEMA).parquet(
        str(tmp_path / "landing")
    )
    job = ErrorRateTracker(spark, str(tmp_path / "job"))
    crash_once_after(monkeypatch, KeyedTable, "upsert")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()
    assert [row.attempts for row in job.result().collect()] == [1, 1, 1, 1]


def test_live_ratings_recover_from_crash_between_table_upserts(
    spark, tmp_path, monkeypatch
):
    store = ReviewStore(spark, str(tmp_path / "store"))
    store.load(
        spark.createDataFrame([(1, 1, None)], schemas.CHECKPOINTS_SCHEMA),
        make_reviews_df(spark, [review(stars=2)]),
    )
    job = LiveRatings(store, str(tmp_path / "job"))
    crash_once_after(monkeypatch, KeyedTable, "upsert")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.start(store.stream_commits()).awaitTermination()
    job.start(store.stream_commits()).awaitTermination()
    assert [(row.review_count, row.mean_stars) for row in job.result().collect()] == [
        (1, 2.0)
    ]


@pytest.mark.parametrize("step", ["append", "commit"])
def test_replayed_batch_of_runs_is_stored_exactly_once(
    spark, tmp_path, monkeypatch, step
):
    tables = make_hb_feed(
        tmp_path / "data", (5, [make_hb_page(4)]), (9, [make_hb_page(8, 4)])
    )
    dataset = Dataset(spark, tables.path, str(tmp_path / "store"))
    dataset.runs.write.parquet(str(tmp_path / "landing"))
    stream_df = spark.readStream.schema(schemas.RUNS_SCHEMA).parquet(
        str(tmp_path / "landing")
    )
    job = RunCollector(dataset, ["hb"])
    crash_once_after(monkeypatch, ReviewStore, step)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.start(stream_df).awaitTermination()
    job.start(stream_df).awaitTermination()
    assert sorted(
        (row.run_id, row.review_date.day) for row in job.result().collect()
    ) == [(1, 4), (2, 8)]
