"""Test the storage layer: commits, restarts, upserts, exports and scratch directories."""

import csv
import json
from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from shelftalk import files, schemas
from shelftalk.collection.crawl import Crawl
from shelftalk.collection.ingest import ingest, stage
from shelftalk.collection.policy import LOSSLESS, STANDARD
from shelftalk.plans.collection.ingestion import ingest_all_sites
from shelftalk.plans.store.maintenance import compact, upsert_reviews, store_vacuum
from shelftalk.plans.store.views import review_count
from shelftalk.sources.csv_export import append_csv, read_csv, write_csv
from shelftalk.sources.dataset import Dataset, open_with_writable_store
from shelftalk.sources.keyed_table import KeyedTable
from shelftalk.sources.landing import load_captures, read_loaded_captures, read_outcomes
from shelftalk.sources.sheets import import_sheets
from shelftalk.sources.store import ReviewStore, read_committed_reviews
from shelftalk.sources.tables import publish
from shelftalk.workspace import (
    Workspace,
    materialize,
    scratch_scope,
    get_checkpoint_root,
)
from tests.support.awkward import HEADERS, EDGE_CASE_TEXTS
from tests.support.builders import (
    capture,
    make_hb_feed,
    make_hb_page,
    numbered,
    review,
    make_reviews_df,
)
from tests.support.session import settings
from tests.support.tables import assert_rows_equal


def collect_stored_days(store):
    return sorted((row.run_id, int(row.date[-2:])) for row in store.reviews().collect())


def test_missing_store_is_empty_with_full_schema(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path / "nothing"))
    assert (store.reviews().columns, store.reviews().count()) == (
        schemas.REVIEW_COLUMNS,
        0,
    )
    assert store.checkpoints().isEmpty()
    with pytest.raises(FileNotFoundError):
        read_committed_reviews(spark, store.root)


def test_ingest_is_idempotent_and_leaves_input_tables_unchanged(spark, tmp_path):
    tables = make_hb_feed(tmp_path / "data", (5, [make_hb_page(4, 3)]), (9, ["cut {"]))
    original_files = {path: path.read_bytes() for path in Path(tables.path).iterdir()}
    store = ReviewStore(spark, str(tmp_path / "store"))
    first, second = (
        ingest_all_sites(spark, tables.path, store.root, ["hb"]).first()
        for _ in range(2)
    )
    assert first[2:] == (1, 1, 0, 2, 2, date(2024, 1, 5))
    assert second[2:] == (0, 1, 2, 0, 2, date(2024, 1, 5))
    assert (store.written_rows().count(), store.checkpoints().count()) == (2, 1)
    assert [(row.run_id, row.reason) for row in store.rejects().collect()] == [
        (2, "bad_body")
    ]
    assert {
        path: path.read_bytes() for path in Path(tables.path).iterdir()
    } == original_files


def test_restart_replaces_uncommitted_rows_even_when_rerun_is_empty(spark, tmp_path):
    root = str(tmp_path / "store")
    before = make_hb_feed(
        tmp_path / "before",
        (5, [make_hb_page(4, 3)]),
        (9, [make_hb_page(8)]),
        reviews=numbered([review()]),
    )
    interrupted = open_with_writable_store(
        spark, before.path, root, inherit_reviews=True
    )
    stage(Crawl(interrupted, ["hb"]), interrupted.store, interrupted.store.begin())
    assert (
        interrupted.store.written_rows().count(),
        collect_stored_days(interrupted.store),
    ) == (4, [])

    after = make_hb_feed(
        tmp_path / "after", (5, [make_hb_page()]), (9, [make_hb_page(8)])
    )
    restarted = Dataset(spark, after.path, root)
    ingest(restarted, ["hb"])
    assert collect_stored_days(restarted.store) == [(2, 8)]

    written_paths = set(Path(root).rglob("*"))
    ingest(restarted, ["hb"])
    assert set(Path(root).rglob("*")) == written_paths


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (STANDARD, [(1, 20), (2, 23), (2, 25)]),
        (LOSSLESS, [(1, 20), (2, 21), (2, 23), (2, 24), (2, 25)]),
    ],
)
def test_policy_controls_ingestion_of_same_day_and_out_of_order_reviews(
    spark, tmp_path, policy, expected
):
    tables = make_hb_feed(
        tmp_path / "data",
        (21, [make_hb_page(20)]),
        (26, [make_hb_page(23, 21, 24), make_hb_page(25, 20)]),
    )
    dataset = Dataset(spark, tables.path, str(tmp_path / "store"))
    ingest(dataset, ["hb"], policy)
    assert collect_stored_days(dataset.store) == expected


def test_reports_and_vacuum_work_on_written_store(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path / "data"))
    dataset = Dataset(
        spark, make_hb_feed(tmp_path / "given", (5, []), (6, []), (7, [])).path
    )
    dataset.feeds.write.parquet(f"{store.root}/feeds.parquet")
    dataset.runs.write.parquet(f"{store.root}/runs.parquet")
    store.append(
        store.begin(),
        make_reviews_df(spark, [review(run_id=run_id) for run_id in (1, 2, 2, 3)]),
    )
    attempt = store.begin()
    store.append(attempt, make_reviews_df(spark, [review(run_id=2)]))
    store.commit(
        attempt,
        spark.createDataFrame([(2, 1, "2024-01-06")] * 2, schemas.CHECKPOINTS_SCHEMA),
    )

    assert review_count(spark, store.root).first().feed_reviews == 1
    report_df = store_vacuum(spark, store.root, str(tmp_path / "clean")).drop("source")
    expected = [(1, "abandoned", 1, 0), (2, "committed", 3, 1), (3, "pending", 1, 1)]
    assert sorted(map(tuple, report_df.collect())) == expected
    assert (
        collect_stored_days(ReviewStore(spark, str(tmp_path / "clean")))
        == collect_stored_days(store)
        == [(2, 1)]
    )


def test_stale_writer_cannot_commit_after_concurrent_commit(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path))
    checkpoints_df = spark.createDataFrame([(1, 1, None)], schemas.CHECKPOINTS_SCHEMA)
    stale_attempt = store.begin()
    newer_attempt = store.begin()
    for attempt in (stale_attempt, newer_attempt):
        store.append(attempt, make_reviews_df(spark, [review()]))
    store.commit(newer_attempt, checkpoints_df)
    with pytest.raises(RuntimeError, match="another writer"):
        store.commit(stale_attempt, checkpoints_df)
    assert collect_stored_days(store) == [(1, 1)]


def test_append_respects_rows_per_file_limit(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path), rows_per_file=501)
    store.append(store.begin(), make_reviews_df(spark, [review()] * 1100).coalesce(1))
    assert sorted(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
    ) == [98, 501, 501]


def test_existing_data_is_never_overwritten(spark, tmp_path):
    tables = make_hb_feed(tmp_path)
    with pytest.raises(ValueError, match="plain table"):
        ingest(Dataset(spark, tables.path))
    with pytest.raises(AnalysisException, match="already exists"):
        publish(spark.range(1), "numbers", tables.path)


def test_unknown_site_is_rejected_before_any_write(spark, tmp_path):
    with pytest.raises(ValueError, match="choose sites"):
        ingest_all_sites(
            spark,
            make_hb_feed(tmp_path / "data").path,
            str(tmp_path / "store"),
            ["hb", "zz"],
        )
    assert not (tmp_path / "store").exists()


def test_keyed_table_handles_repeated_upserts_interrupted_writes_and_snapshots(
    spark, tmp_path
):
    schema = "key int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_changes=3)
    assert table.read().isEmpty()
    expected = {}
    for step, changes in enumerate(
        [
            {1: "a", 2: "a"},
            {2: "b"},
            {2: "b"},
            {},
            {3: "c", 1: None},
            {1: "d"},
            {4: "e"},
        ]
    ):
        table.upsert(spark.createDataFrame(list(changes.items()), schema))
        expected |= changes
        if step == 1:
            uncommitted_writer = spark.createDataFrame([(1, "never")], schema).write
            uncommitted_writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            )
            uncommitted_writer.parquet(f"{tmp_path}/0000000003-changes")
        assert sorted(map(tuple, table.read().collect())) == sorted(expected.items())
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_bucketed_table_reads_and_rewrites_only_affected_buckets_and_cleans_up_own_files(
    spark, tmp_path
):
    def open_table(buckets=16):
        return KeyedTable(
            spark,
            str(tmp_path),
            "id bigint, value int",
            ["id"],
            max_changes=2,
            buckets=buckets,
        )

    open_table().replace(spark.range(200).selectExpr("id", "0 AS value"))
    initial_files = set(tmp_path.rglob("*.parquet"))
    table = open_table()
    for value in range(1, 7):
        table.upsert(spark.range(7, 8).selectExpr("id", f"{value} AS value"))
    assert dict(table.read().collect()) == dict.fromkeys(range(200), 0) | {7: 6}
    matching_df = table.read_matching(spark.range(7, 9))
    assert (dict(matching_df.collect()), len(matching_df.inputFiles())) == (
        {7: 6, 8: 0},
        2,
    )
    remaining_files = set(tmp_path.rglob("*.parquet"))
    assert (
        len(initial_files),
        initial_files <= remaining_files,
        len(remaining_files - initial_files),
    ) == (16, True, 4)
    with pytest.raises(ValueError, match="buckets"):
        open_table(buckets=4).read()


def test_bucket_count_grows_with_table_and_is_detected_on_reopen(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark,
            str(tmp_path),
            "id bigint, value int",
            ["id"],
            buckets=None,
            bucket_bytes=20_000,
        )

    bucket_counts = []
    for value, num_rows in enumerate([100, 3000, 10, 12_000, 5]):
        open_table().upsert(
            spark.range(0, num_rows, 1, 1).selectExpr("id", f"{value} AS value")
        )
        bucket_counts.append(
            len({file.split("/")[-2] for file in open_table().read().inputFiles()})
        )
    assert (
        1
        == bucket_counts[0]
        < bucket_counts[1]
        == bucket_counts[2]
        < bucket_counts[3]
        == bucket_counts[4]
    )
    for num_keys in (3, 2000):
        matching_df = open_table().read_matching(spark.range(4, 4 + num_keys))
        assert dict(matching_df.collect()) == dict.fromkeys(
            range(5, 4 + num_keys), 3
        ) | {4: 4}


def test_upsert_reviews_is_idempotent(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        f"review_id binary, {schemas.REVIEWS_SCHEMA}, action string",
        ["review_id"],
    )
    upsert_reviews(table, make_reviews_df(spark, [review(), review(votes_like="1")]))
    incoming_df = make_reviews_df(
        spark, [review(run_id=2), review(run_id=2, seller="ignored")]
    )
    for _ in range(2):
        upsert_reviews(table, incoming_df)
        rows = (
            table.read()
            .orderBy("pos")
            .select("run_id", "votes_like", "seller", "action")
            .collect()
        )
        assert list(map(tuple, rows)) == [
            (1, None, None, "inserted"),
            (1, None, None, "updated"),
        ]


def test_export_writes_ordered_plain_csv_that_round_trips(spark, tmp_path):
    texts = [None, "\0", "\ufeffx", "#x", "\\N", '""', "productTitle", *EDGE_CASE_TEXTS]
    overrides = [
        {"product_title": text, "comment": text, "product_url": text}
        for text in texts * 4
    ]
    rows = numbered(
        review(source=source, **fields)
        for fields in overrides
        for source in ("hb", "az")
    )
    export_dir = tmp_path / "export"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_csv(
            spark.createDataFrame(rows[::-1], schemas.REVIEWS_SCHEMA),
            str(export_dir),
            rows_per_file=5,
        )

    comments = []
    for file in sorted(export_dir.glob("source=hb/*.csv")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == HEADERS
        assert len(records) <= 5
        comments += [record[HEADERS.index("comment")] for record in records]
    assert comments == [text or "" for text in texts * 4]
    assert_rows_equal(
        read_csv(spark, str(export_dir)),
        [row | {"row_no": row["pos"] // 2 + 1} for row in rows],
    )


def test_export_preserves_order_beyond_1000_files_and_writes_header_for_empty_site(
    spark, tmp_path
):
    reviews_df = make_reviews_df(spark, [review(comment=str(i)) for i in range(1005)])
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_csv(reviews_df, str(tmp_path / "out"), rows_per_file=1)

    def read_site_files(site):
        return [
            list(csv.reader(file.read_text().splitlines()))
            for file in sorted(tmp_path.glob(f"*/*={site}/*.csv"))
        ]

    assert [
        int(record[HEADERS.index("comment")]) for _, record in read_site_files("hb")
    ] == list(range(1005))
    assert read_site_files("az") == [[HEADERS]]


@pytest.mark.parametrize("export", [write_csv, append_csv])
def test_export_driver_filesystem_calls_do_not_grow_with_file_count(
    spark, tmp_path, monkeypatch, export
):
    reviews_df = make_reviews_df(spark, [review(comment=str(i)) for i in range(300)])
    original_locate = files._locate
    call_counts = Counter()
    monkeypatch.setattr(
        files,
        "_locate",
        lambda *args: call_counts.update([rows_per_file]) or original_locate(*args),
    )
    for rows_per_file in (300, 1):
        export(reviews_df, str(tmp_path / str(rows_per_file)), rows_per_file)
    assert (
        call_counts[1] == call_counts[300]
        and len(list(tmp_path.glob("1/source=hb/*"))) == 300
    )


def test_compaction_preserves_rows_and_respects_rows_per_file_limit(spark, tmp_path):
    rows = numbered(
        [review(date="2024-01-05")] * 25
        + [review(date="2024-02-05"), review(date=None)]
    )
    compacted_df = compact(
        spark.createDataFrame(rows, schemas.REVIEWS_SCHEMA),
        str(tmp_path / "table"),
        rows_per_file=10,
    )
    assert_rows_equal(compacted_df.drop("review_month"), rows)
    file_row_counts = [
        (file.parent.name, pq.read_metadata(file).num_rows)
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sorted(
        (partition.removeprefix("review_month="), num_rows)
        for partition, num_rows in file_row_counts
    ) == [
        ("2024-01", 5),
        ("2024-01", 10),
        ("2024-01", 10),
        ("2024-02", 1),
        ("undated", 1),
    ]


def test_sheet_import_writes_reviews_and_quarantine(spark, tmp_path):
    sheet_rows = [
        (1, 1, HEADERS),
        (1, 2, ["x"] * 15),
        (1, 3, ["short"]),
        (1, 4, None),
        (2, 1, ["y"] * 15),
    ]
    rows = [(sheet_id, row_no, "hb", cells) for sheet_id, row_no, cells in sheet_rows]
    import_sheets(spark.createDataFrame(rows, schemas.SHEET_ROWS_SCHEMA), str(tmp_path))
    assert pq.read_table(tmp_path / "reviews")["comment"].to_pylist() == ["x"]
    quarantine = pq.read_table(tmp_path / "quarantine").to_pylist()
    expected = [("bad_sheet", ["y"] * 15), ("bad_width", ["short"])]
    assert sorted((row["status"], row["cells"]) for row in quarantine) == expected


def test_load_captures_assigns_one_outcome_per_input_line(spark, tmp_path):
    valid = capture(1, seconds=0.000123, body='a\r\n"😡"')
    unfinished = capture(2, None, run_id=9)
    line, unfinished_line = (
        json.dumps(row | {"fetched_at": row["fetched_at"].isoformat()})
        for row in (valid, unfinished)
    )
    # Synthetic malformed uploads.
    malformed = [line[:30], line[:30], "", f"[{line}]", line + line]
    incomplete = '{"capture_id": 3}'
    (tmp_path / "landing.jsonl").write_text(
        "\n".join([line, *malformed, incomplete, line, unfinished_line, line])
    )
    runs_df = spark.createDataFrame([(1,)], "run_id bigint")
    output_dir = str(tmp_path / "loaded")

    counts_df = load_captures(
        spark, str(tmp_path / "landing.jsonl"), runs_df, output_dir
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        ("incomplete", "unknown", "unknown", 1, 0),
        ("loaded", "hb", "reviews", 1, 6),
        ("malformed", "unknown", "unknown", len(malformed), 0),
        ("repeat", "hb", "reviews", 2, 12),
        ("unfinished", "hb", "reviews", 1, 0),
    ]
    assert_rows_equal(read_loaded_captures(spark, output_dir), [valid])
    assert_rows_equal(
        read_loaded_captures(spark, output_dir, with_held_back=True),
        [valid, unfinished],
    )
    assert {row.raw_line for row in read_outcomes(spark, output_dir).collect()} == {
        None,
        *malformed,
        incomplete,
    }


def test_workspace_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(root.iterdir())
    with Workspace(spark) as workspace:
        assert workspace.keep(spark.range(3), "numbers").count() == 3
        assert len(set(root.iterdir()) - initial_paths) == 1
    assert set(root.iterdir()) == initial_paths


def test_scratch_scope_removes_only_tables_materialized_inside_it(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_scope_df = materialize(spark.range(2), "numbers")
    initial_paths = set(root.iterdir())
    with scratch_scope(spark):
        assert materialize(spark.range(3), "numbers").count() == 3
    assert (set(root.iterdir()), outer_scope_df.count()) == (initial_paths, 2)


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_root(cluster_session)
