"""Tests for store time travel, changes between versions, and incremental readers."""

from collections import Counter
from datetime import date

import pytest

from shelftalk import schemas
from shelftalk.cli import main
from shelftalk.collection.runs import feed_cutoffs
from shelftalk.plans.store import versions
from shelftalk.sources.changes import get_changes_since, get_version_history
from shelftalk.sources.csv_export import export_incremental, read_deliveries
from shelftalk.sources.store import ReviewStore
from shelftalk.streaming.reviews import LiveRatings
from tests.support.builders import make_hb_feed, numbered, review, make_reviews_df
from tests.support.cells import stored
from tests.support.session import jobs_started, get_physical_plan, corrupt_files

# Expected review comments in each version of the ``store`` fixture, keyed by (run_id, pos).
VERSION_COMMENTS = [
    {},
    {(11, 0): "plain", (11, 1): "lost", (11, 2): None},
    {
        (11, 0): "plain",
        (11, 1): "lost",
        (11, 2): None,
        (12, 0): "new",
        (21, 0): "brief",
    },
    {
        (11, 0): "plain",
        (11, 1): "lost",
        (11, 2): None,
        (12, 0): "new",
        (21, 0): "brief",
    },
    {(11, 0): "plain", (11, 2): "", (11, 3): "found", (12, 0): "new"},
]


def make_review_rows(comments, source="hb"):
    return [
        review(
            source=source, run_id=run_id, pos=pos, comment=comment, buyer_name="buyer"
        )
        for (run_id, pos), comment in comments.items()
    ]


def write(store, comments, *runs, source="hb", replay=False):
    """Append reviews and commit the given runs (recommit if ``replay``), using ``run_id // 10`` as the feed ID."""
    checkpoints_df = store.spark.createDataFrame(
        [(run_id, run_id // 10, "2024-01-01") for run_id in runs],
        schemas.CHECKPOINTS_SCHEMA,
    )
    store.append(
        attempt := store.begin(),
        make_reviews_df(store.spark, make_review_rows(comments, source)),
    )
    (store.recommit if replay else store.commit)(attempt, checkpoints_df)


def contents(store):
    return {(row.run_id, row.pos): row.comment for row in store.reviews().collect()}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Build a compacted store with four versions: base tables, a collection, a manual cutoff and a replay.

    The store also contains uncommitted rows from an abandoned attempt and from runs written without a checkpoint.
    """
    tmp_dir = tmp_path_factory.mktemp("versions")
    rows = numbered(make_review_rows(VERSION_COMMENTS[1] | {(12, 0): "plain leftover"}))
    base_tables = make_hb_feed(
        tmp_dir / "plain", reviews=rows, checkpoints=[{"run_id": 11, "feed_id": 1}] * 2
    )
    store = ReviewStore(spark, str(tmp_dir / "store"))
    store.continue_from(ReviewStore(spark, base_tables.path))
    store.append(
        store.begin(), make_reviews_df(spark, make_review_rows({(12, 0): "stopped"}))
    )
    write(store, {(12, 0): "new", (21, 0): "brief", (13, 0): "unmarked"}, 12, 21)
    store.set_cutoffs(
        spark.createDataFrame([(1, "2020-02-02")], "feed_id long, cutoff string")
    )
    write(store, VERSION_COMMENTS[4] | {(12, 0): "unmarked"}, 11, 21, replay=True)
    store.merge_small_commits(fan_in=4)
    return store


def test_time_travel_returns_read_only_snapshot_of_each_version(store):
    assert [
        contents(store.at(version)) for version in range(store.version() + 1)
    ] == VERSION_COMMENTS
    cutoffs = [
        feed_cutoffs(store.at(version).checkpoints())
        .filter("feed_id = 1")
        .first()
        .cutoff
        for version in (2, 3)
    ]
    assert cutoffs == [date(2024, 1, 1), date(2020, 2, 2)]
    with pytest.raises(ValueError, match="read-only"):
        store.at(4).begin()
    for view, version in [(store, -1), (store, 5), (store.at(2), 3)]:
        with pytest.raises(ValueError, match="no version"):
            view.at(version)


@pytest.mark.parametrize(
    ("since", "until"), [(0, 4), (1, 2), (1, 4), (2, 3), (3, 4), (4, 4)]
)
def test_changes_match_diff_between_versions(store, since, until):
    old = VERSION_COMMENTS[since]
    new = VERSION_COMMENTS[until]
    expected = [("insert", None, *key, new[key]) for key in new.keys() - old]
    expected += [("delete", None, *key, old[key]) for key in old.keys() - new]
    expected += [
        ("update", "comment", *key, new[key])
        for key in old.keys() & new
        if old[key] != new[key]
    ]
    changes_df = get_changes_since(store.at(until), since).select(
        "change", "changed_cells", "run_id", "pos", "comment"
    )
    assert Counter(changes_df.collect()) == Counter(expected)


def test_append_only_changes_scan_only_new_reviews_without_full_outer_join(store):
    plan = get_physical_plan(get_changes_since(store.at(2), 1))
    assert "FullOuter" not in plan
    assert (
        sum("FileScan" in line and "comment#" in line for line in plan.splitlines())
        == 1
    )


def test_history_counts_runs_and_rows_without_scanning_reviews(spark, store, tmp_path):
    history_df = get_version_history(store)
    assert "/reviews" not in get_physical_plan(history_df, "formatted")
    expected = [
        (1, 1, 0, 3, 0, 0, 3),
        (2, 2, 0, 2, 0, 0, 5),
        (3, 0, 0, 0, 0, 1, 5),
        (4, 0, 2, 3, 4, 0, 4),
    ]
    assert sorted(history_df.collect()) == expected
    assert get_version_history(ReviewStore(spark, str(tmp_path))).collect() == []


def test_branch_rolls_back_replay_and_isolates_writes(spark, store, tmp_path):
    branch, child_branch = (
        ReviewStore(spark, str(tmp_path / name)) for name in ("branch", "twig")
    )
    main(["branch", store.root, branch.root, "--version", "3"])
    main(["branch", branch.root, child_branch.root])
    write(branch, {(12, 0): "mended"}, 12, replay=True)
    assert list(map(contents, (store, branch, child_branch))) == [
        VERSION_COMMENTS[4],
        VERSION_COMMENTS[3] | {(12, 0): "mended"},
        VERSION_COMMENTS[3],
    ]

    main(
        ["changes", branch.root, "--since", "1", "--output", str(tmp_path / "changes")]
    )
    main(["versions", branch.root, "--output", str(tmp_path / "versions")])
    changes_df, history_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("changes", "versions")
    )
    assert changes_df.select("change", "comment").collect() == [("update", "mended")]
    assert sorted(history_df.collect()) == [
        (1, 3, 0, 5, 0, 1, 5),
        (2, 0, 1, 1, 1, 0, 5),
    ]


def test_incremental_export_reads_only_new_commits_and_backfills_new_site(
    spark, tmp_path
):
    store = ReviewStore(spark, str(tmp_path / "store"))
    export_path = str(tmp_path / "export")
    write(store, {(21, 0): "early"}, 21, source="ty")
    export_incremental(store, export_path, ["hb"])
    export_incremental(store, export_path, ["hb", "ty"])
    corrupt_files(tmp_path.glob("store/reviews/*/*/*.parquet"))
    write(store, {(11, 0): "late"}, 11)
    main(["export", store.root, export_path, "--append", "--sites", "ty", "hb"])
    with jobs_started(spark) as get_job_count:
        export_incremental(store, export_path, ["ty"])
    assert get_job_count() == 0
    exported_df = read_deliveries(spark, export_path).select(
        "source", "delivery", "comment"
    )
    assert sorted(exported_df.collect()) == [("hb", 3, "late"), ("ty", 2, "early")]


def test_live_ratings_skip_abandoned_attempt_between_commits(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path / "store"))
    write(store, {(11, 0): "first"}, 11)
    store.append(
        abandoned_attempt := store.attempts()[0] + 1,
        make_reviews_df(spark, make_review_rows({(12, 0): "stopped"})),
    )
    corrupt_files(
        tmp_path.glob(f"store/reviews/attempt={abandoned_attempt}/*/*.parquet")
    )
    write(store, {(12, 0): "second"}, 12)
    job = LiveRatings(store, str(tmp_path / "job"))
    job.start(store.stream_commits()).awaitTermination()
    assert job.result().first().review_count == 2


def test_store_versions(spark, tables, tmp_path):
    history = sorted(
        versions.store_versions(spark, tables.path, str(tmp_path)).collect()
    )
    store = ReviewStore(spark, str(tmp_path))
    assert [row.stored_rows for row in history] == [
        store.at(row.version).reviews().count() for row in history
    ]
    assert history[0].runs_added == len(
        {checkpoint["run_id"] for checkpoint in tables.rows["checkpoints"]}
    )
    assert history[0].rows_added == len(stored(tables.rows))
    assert history[-1].rows_added == len(tables.collection().rows("kept"))
