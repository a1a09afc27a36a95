"""Test which rows and files are read after concurrent or interrupted writes."""

from contextlib import ExitStack
from datetime import date

import pytest

from shelftalk import schemas
from shelftalk.cli import main
from shelftalk.collection.runs import feed_cutoffs
from shelftalk.plans.ratings.products import rate_products
from shelftalk.settings import temporarily
from shelftalk.sources.store import ReviewStore, read_committed_reviews
from tests.support.builders import make_hb_feed, numbered, review, make_reviews_df
from tests.support.session import jobs_started, get_physical_plan, corrupt_files


def marks(spark, *run_ids):
    """Build a checkpoints DataFrame for the given runs, using run_id // 10 as the feed ID."""
    return spark.createDataFrame(
        [(run_id, run_id // 10, "2024-01-01") for run_id in run_ids],
        schemas.CHECKPOINTS_SCHEMA,
    )


def staged(store, comment, *run_ids):
    attempt = store.begin()
    store.append(
        attempt,
        make_reviews_df(
            store.spark, [review(run_id=run_id, comment=comment) for run_id in run_ids]
        ),
    )
    return attempt


def collect_run_comments(reviews_df):
    return sorted((row.run_id, row.comment) for row in reviews_df.collect())


def set_cutoff(store, feed_id, cutoff):
    store.set_cutoffs(
        store.spark.createDataFrame([(feed_id, cutoff)], "feed_id long, cutoff string")
    )


def test_uncommitted_rows_are_excluded_without_eager_scan(spark, tmp_path):
    rows = numbered(
        [
            review(run_id=11, comment="plain"),
            review(run_id=12, comment="plain leftover"),
        ]
    )
    base_tables = make_hb_feed(
        tmp_path / "plain", reviews=rows, checkpoints=[{"run_id": 11, "feed_id": 1}] * 2
    )
    first_store, second_store = (
        ReviewStore(spark, str(tmp_path / name)) for name in ("first", "second")
    )
    first_store.continue_from(ReviewStore(spark, base_tables.path))
    uncommitted_attempt = staged(first_store, "stopped", 12)
    first_store.commit(
        staged(first_store, "collected", 12, 13, 14), marks(spark, 12, 13)
    )
    second_store.continue_from(first_store)
    before_replay_df = second_store.reviews()
    second_store.recommit(staged(second_store, "replayed", 11), marks(spark, 11, 13))
    corrupt_files(
        tmp_path.glob(f"first/reviews/attempt={uncommitted_attempt}/*/*.parquet")
    )

    with jobs_started(spark) as get_job_count:
        reports = [
            rate_products(read_committed_reviews(spark, root))
            for root in (base_tables.path, second_store.root)
        ]
    assert get_job_count() == 0
    assert [report.first().review_count for report in reports] == [1, 2]
    assert collect_run_comments(second_store.reviews()) == [
        (11, "replayed"),
        (12, "collected"),
    ]
    assert collect_run_comments(before_replay_df) == [
        (11, "plain"),
        (12, "collected"),
        (13, "collected"),
    ]

    run_sizes_df = second_store.run_sizes()
    assert "/reviews" not in get_physical_plan(run_sizes_df, "formatted")
    assert {row.run_id: row.stored_rows for row in run_sizes_df.collect()} == {
        11: 1,
        12: 1,
        13: 0,
    }


def test_new_cutoff_in_copied_store_overrides_copied_cutoffs(spark, tmp_path):
    original_store, copied_store = (
        ReviewStore(spark, str(tmp_path / name)) for name in ("original", "copy")
    )
    for cutoff in ("2021-01-01", "2022-01-01", "2023-01-01"):
        set_cutoff(original_store, 1, cutoff)
    copied_store.load(original_store.checkpoints(), original_store.reviews())
    set_cutoff(copied_store, 1, "2020-01-01")
    assert feed_cutoffs(copied_store.checkpoints()).first().cutoff == date(2020, 1, 1)


def test_config_is_restored_when_last_context_exits(spark):
    config_key = "shelftalk.test.setting"
    first_stack = ExitStack()
    second_stack = ExitStack()
    for stack in (first_stack, second_stack):
        stack.enter_context(temporarily(spark, config_key, "on"))
    first_stack.close()
    assert spark.conf.get(config_key) == "on"
    second_stack.close()
    assert spark.conf.get(config_key, None) is None
