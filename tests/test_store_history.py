"""Test sequences of store jobs (backfills, manual cutoffs, ingestion and replays) and their effect on readers."""

from collections import Counter
from datetime import date
from pathlib import Path
from shutil import copyfile

import pytest
from pyspark.sql import functions as F

from shelftalk import schemas
from shelftalk.collection.ingest import ingest
from shelftalk.collection.replay import replay_runs
from shelftalk.operators.joins import as_of_join
from shelftalk.plans.collection import repairs
from shelftalk.plans.ratings import brands
from shelftalk.plans.registry import discover_jobs
from shelftalk.plans.sql import get_job_sql
from shelftalk.plans.store import coverage, exchange, quality
from shelftalk.sources.dataset import Dataset, open_with_writable_store
from shelftalk.sources.row_numbers import SiteRowNumbers
from shelftalk.sources.sheets import backfill_sheets
from shelftalk.sources.store import ReviewStore
from tests.support.builders import make_hb_feed, make_hb_page, review, make_reviews_df
from tests.support.cells import LINEAGE_COLUMNS, grouped, identity, lineage, stored
from tests.support.sequential import SequentialCollection
from tests.support.session import corrupt_files
from tests.support.tables import assert_rows_equal, collect_rows

MIN_DATE = date(1900, 1, 1)
REPORT_JOBS = [
    name
    for name, job in discover_jobs().items()
    if (
        ".ratings." in job.__module__
        or job.__module__.endswith(("views", "quality", "coverage"))
    )
    and name not in ("rating_refresh", "approx_collection_delay")
]


def test_as_of_join_matches_latest_strictly_earlier_entry(spark):
    history = [
        (1, None, 2, "b"),
        (1, None, 1, "a"),
        (1, 5, None, "c"),
        (1, 5, 3, "d"),
        (1, 9, None, "e"),
    ]
    history = spark.createDataFrame(
        [*history, (2, 7, 0, "f")], "key int, at int, turn int, value string"
    )
    left_df = spark.createDataFrame(
        [(1, 5), (1, 5), (1, 6), (1, 9), (1, 10), (2, 7), (3, 8)], "key int, at int"
    )
    joined_df = (
        as_of_join(left_df, history, "last", ["key"], ["at", "turn"])
        .orderBy("key", "at")
        .select("last.value")
    )
    assert [row.value for row in joined_df.collect()] == [
        "b",
        "b",
        "d",
        "d",
        "e",
        None,
        None,
    ]


def test_replay_respects_cutoff_set_before_first_run(spark, tmp_path):
    tables = make_hb_feed(
        tmp_path / "data", (9, [make_hb_page(8, 6, 4, 2)]), (12, [make_hb_page(11, 8)])
    )
    dataset = Dataset(spark, tables.path, str(tmp_path / "store"))
    for cutoff in ("2024-01-03", "2024-01-05"):
        dataset.store.set_cutoffs(dataset.feeds.withColumn("cutoff", F.lit(cutoff)))
    ingest(dataset, ["hb"])
    replay_runs(dataset, dataset.runs)
    jan_3, jan_5, jan_9, jan_12 = (date(2024, 1, day) for day in (3, 5, 9, 12))
    assert sorted(repairs.get_cutoff_history(dataset.store).collect()) == [
        (1, 1, "hand", None, MIN_DATE, jan_3, 0),
        (1, 2, "hand", None, jan_3, jan_5, 0),
        (1, 3, "run", 1, jan_5, jan_9, 2),
        (1, 4, "run", 2, jan_9, jan_12, 1),
    ]
    dataset.runs.write.parquet(f"{dataset.store.root}/runs.parquet")
    edits_df = quality.cutoff_edits(spark, dataset.store.root).select(
        "entry_no", "days_skipped", "days_reopened"
    )
    assert sorted(edits_df.collect()) == [(1, (jan_3 - MIN_DATE).days, 0), (2, 2, 0)]


def test_cutoff_rewind_partially_fills_coverage_gap_and_creates_overlap(spark):
    def make_date(day):
        return date(2024, 1, day)

    runs = [
        (1, make_date(5)),
        (2, make_date(20)),
        (3, make_date(25)),
        (4, make_date(28)),
    ]
    run_cutoffs = [
        (1, 1, "2024-01-05", None),
        (2, 1, "2024-01-20", None),
        (3, 1, "2024-01-24", None),
    ]
    manual_cutoffs = [(1, 1, "2024-01-15", 1), (2, 1, "2024-01-10", 2)]
    checkpoints_df = spark.createDataFrame(
        run_cutoffs * 2 + manual_cutoffs, f"{schemas.CHECKPOINTS_SCHEMA}, revision long"
    )
    spans_df = coverage.compute_coverage_spans(
        spark.createDataFrame(runs, "run_id long, run_date date"), checkpoints_df
    )
    assert sorted(spans_df.drop("feed_id").collect()) == [
        (date(1900, 1, 2), make_date(5), 1),
        (make_date(6), make_date(10), 0),
        (make_date(11), make_date(15), 1),
        (make_date(16), make_date(20), 2),
        (make_date(21), make_date(24), 1),
    ]


def test_cutoff_history(spark, tables):
    rows = tables.rows
    review_counts = Counter(row["run_id"] for row in stored(tables.rows))
    checkpoint_by_run = {
        row["run_id"]: row
        for row in sorted(rows["checkpoints"], key=lambda row: row["run_id"])
    }
    checkpoints_by_feed = grouped(
        checkpoint_by_run.values(), lambda row: row["feed_id"]
    )
    rewound_feeds = []
    for feed in rows["feeds"]:
        last_run_id = max(
            (row["run_id"] for row in checkpoints_by_feed.get(feed["feed_id"], [])),
            default=-(2**63),
        )
        rewound_feeds.append(
            feed
            | {
                "cutoff": repairs.DEFAULT_REWIND_DATES[feed["source"]],
                "run_id": last_run_id,
            }
        )
    visits_by_feed = SequentialCollection(
        rows | {"checkpoints": rewound_feeds}
    ).visits_by_feed()
    expected = []
    for feed in rewound_feeds:
        prior_checkpoints, new_visits = checkpoints_by_feed.get(
            feed["feed_id"], []
        ), visits_by_feed.get(feed["feed_id"], [])
        entries = [
            (
                "run",
                row["run_id"],
                SequentialCollection._cutoff(row),
                review_counts[row["run_id"]],
            )
            for row in prior_checkpoints
        ]
        entries.append(("hand", None, date.fromisoformat(feed["cutoff"]), 0))
        entries += [
            ("run", visit.run["run_id"], visit.next_cutoff, len(visit.kept))
            for visit in new_visits
            if visit.succeeds
        ]
        for i, entry in enumerate(entries):
            sequence_fields = {
                "entry_no": i + 1,
                "cutoff_before": entries[i - 1][2] if i else MIN_DATE,
            }
            expected.append(
                feed
                | sequence_fields
                | dict(zip(("cause", "run_id", "cutoff", "review_count"), entry))
            )
    assert_rows_equal(repairs.cutoff_history(spark, tables.path), expected)


def test_site_row_numbers(spark, tables, tmp_path):
    def get_dedup_key(row):
        return tuple(
            part or None
            for part in identity(row | {"product_url": row["product_url"] or ""})
        )

    existing_keys = set(map(get_dedup_key, stored(tables.rows)))
    sheet_rows = tables.sql(get_job_sql(exchange.sheet_import))
    new_rows = [
        row
        for row in sheet_rows
        if row["status"] == "imported" and get_dedup_key(row) not in existing_keys
    ]
    rows_by_origin = {
        "sheet": sorted(new_rows, key=lambda row: (row["sheet_id"], row["row_no"])),
        "stored": sorted(stored(tables.rows), key=lineage),
        "collected": sorted(tables.collection().rows("kept"), key=lineage),
    }
    null_defaults = dict.fromkeys([*LINEAGE_COLUMNS, "sheet_id", "row_no"])
    site_counts = Counter()
    expected = []
    for origin, rows in rows_by_origin.items():
        for row in rows:
            site_counts[row["source"]] += 1
            expected.append(
                null_defaults
                | row
                | {"origin": origin, "site_row_no": site_counts[row["source"]]}
            )
    for _ in range(2):
        assert_rows_equal(
            exchange.site_row_numbers(spark, tables.path, str(tmp_path)), expected
        )


def test_row_numbering_is_stable_across_replay_and_reads_only_new_commits(
    spark, tmp_path
):
    store = ReviewStore(spark, str(tmp_path))

    def write_run(run_id, *positions, commit_fn=store.commit):
        corrupt_files(tmp_path.glob("reviews/*/*/*.parquet"))
        store.append(
            attempt := store.begin(),
            make_reviews_df(
                spark, [review(run_id=run_id, pos=pos) for pos in positions]
            ),
        )
        commit_fn(
            attempt,
            spark.createDataFrame([(run_id, run_id, None)], schemas.CHECKPOINTS_SCHEMA),
        )
        SiteRowNumbers(store).extend()

    write_run(9, 1, 2)
    write_run(4, 0)
    write_run(9, 0, 2, commit_fn=store.recommit)
    row_numbers_df = (
        SiteRowNumbers(store).read().select("site_row_no", "run_id", "pos", "origin")
    )
    expected = [
        (1, 9, 1, "stored"),
        (2, 9, 2, "stored"),
        (3, 4, 0, "collected"),
        (4, 9, 0, "collected"),
    ]
    assert sorted(row_numbers_df.collect()) == expected


@pytest.fixture(scope="module")
def mended(spark, sample, tmp_path_factory):
    """Return paths to a backfilled, rewound, ingested and replayed store and its pre-replay plain-table snapshot."""
    data_dirs = [tmp_path_factory.mktemp(name) for name in ("mended", "flat")]
    dataset = open_with_writable_store(
        spark, sample.path, str(data_dirs[0]), inherit_reviews=True
    )
    backfill_sheets(dataset.sheet_rows, dataset.store)
    dataset.store.set_cutoffs(dataset.feeds.withColumn("cutoff", F.lit("2024-01-01")))
    new_checkpoints_df = dataset.store.checkpoints(ingest(dataset))
    dataset.store.reviews().write.parquet(str(data_dirs[1] / "reviews.parquet"))
    dataset.store.checkpoints().drop("attempt").write.parquet(
        str(data_dirs[1] / "checkpoints.parquet")
    )
    replay_runs(dataset, new_checkpoints_df)
    for data_dir in data_dirs:
        for name in ("sites.parquet", "feeds.parquet", "runs.parquet"):
            copyfile(Path(sample.path, name), data_dir / name)
    return list(map(str, data_dirs))


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_on_replayed_store_matches_pre_replay_snapshot(spark, mended, name):
    actual_df, expected_df = (
        discover_jobs()[name](spark, data_dir) for data_dir in mended
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


def test_backfill_does_not_reduce_brand_competitor_counts(spark, sample, tmp_path):
    exchange.sheet_backfill(spark, sample.path, str(tmp_path))
    before, after = (
        {
            (row.source, row.brand): row
            for row in brands.brand_benchmark(spark, root).collect()
        }
        for root in (sample.path, str(tmp_path))
    )
    assert any(
        after[brand].rated_count > row.rated_count for brand, row in before.items()
    )
    assert all(
        after[brand].rival_count >= row.rival_count for brand, row in before.items()
    )
