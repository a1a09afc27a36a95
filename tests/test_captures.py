"""Tests for the capture table: loading, file pruning, compaction and retention."""

import gzip
import json
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shelftalk import schemas
from shelftalk.collection.ingest import ingest
from shelftalk.collection.replay import replay_runs
from shelftalk.collection.retention import apply_capture_retention
from shelftalk.plans.store.maintenance import capture_retention
from shelftalk.sources.captures import CaptureTable, filter_captures_by_runs
from shelftalk.sources.dataset import Dataset
from shelftalk.streaming.landing import CaptureLoader, LandingCollector
from tests.support.builders import capture, make_hb_feed, make_hb_page
from tests.support.cells import grouped
from tests.support.sequential import responses
from tests.support.session import (
    crash_once_after,
    count_scanned_rows,
    settings,
    corrupt_files,
)
from tests.support.tables import assert_rows_equal


def attempts(spark, *keys):
    rows = [
        capture(capture_id, run_id=run_id, body=f"{run_id}/{capture_id}")
        for run_id, capture_id in keys
    ]
    return spark.createDataFrame(rows, schemas.CAPTURES_SCHEMA)


def collect_capture_keys(captures_df):
    return sorted((row.run_id, row.capture_id) for row in captures_df.collect())


def get_input_files(df):
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def upload_captures(landing_dir, filename, captures, *extra_lines):
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / "_partial").write_text(
        "\n".join([*(json.dumps(row, default=str) for row in captures), *extra_lines])
    )
    (landing_dir / "_partial").rename(landing_dir / filename)


def test_lookup_of_interleaved_runs_reads_only_matching_files(spark, tmp_path):
    table = CaptureTable(spark, str(tmp_path / "captures.parquet"), rows_per_file=1000)
    captures_df = spark.range(100_000).selectExpr(
        "id AS capture_id", "id DIV 2 AS run_id"
    )
    captures_df = captures_df.unionByName(attempts(spark), allowMissingColumns=True)
    for day in range(4):
        table.add(captures_df.filter(F.col("run_id") % 4 == day))
    run_ids = [*range(1, 1001, 4), *range(49_003, 50_000, 4)]
    runs_df = spark.createDataFrame([(run_id,) for run_id in run_ids], "run_id bigint")

    all_files = set(tmp_path.glob("captures.parquet/data/*/*.parquet"))
    matching_files = {
        file
        for file in all_files
        if set(run_ids) & set(pq.read_table(file)["run_id"].to_pylist())
    }
    corrupt_files(all_files - matching_files)
    pruned_df = Dataset(spark, str(tmp_path)).captures_holding(runs_df)
    assert (
        len(run_ids) == 500
        and get_input_files(pruned_df) == matching_files
        and len(matching_files) <= 4 < 100 <= len(all_files)
    )
    assert collect_capture_keys(filter_captures_by_runs(pruned_df, runs_df)) == [
        (run_id, 2 * run_id + page) for run_id in run_ids for page in (0, 1)
    ]


def test_lookup_of_sparse_runs_skips_most_parquet_pages(spark, tmp_path):
    table = CaptureTable(spark, str(tmp_path))
    captures_df = spark.range(10**6).selectExpr(
        "id AS capture_id", "id % 50000 AS run_id"
    )
    table.add(captures_df.unionByName(attempts(spark), allowMissingColumns=True))
    result_df = table.holding(spark.range(0, 50_000, 100).toDF("run_id"))
    assert count_scanned_rows(result_df) < 10**5 and result_df.count() == 10**4


def test_compaction_merges_small_files_and_skips_full_files(spark, tmp_path):
    table = CaptureTable(spark, str(tmp_path), rows_per_file=12)
    batches = [range(12), [12, 13], [14], [15, 16]]
    for capture_ids in batches:
        table.add(
            attempts(
                spark, *((capture_id % 2, capture_id) for capture_id in capture_ids)
            )
        )
    for _ in range(2):
        table.compact()
        assert (len(get_input_files(table.read())), table.retired_files().count()) == (
            2,
            3,
        )
    assert collect_capture_keys(table.read()) == sorted(
        (capture_id % 2, capture_id) for capture_id in range(17)
    )


def test_skewed_run_with_many_duplicates_is_balanced_across_tasks(spark, tmp_path):
    table = CaptureTable(spark, str(tmp_path))
    skewed_df = spark.range(0, 9000, 1, 4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS capture_id", "7L AS run_id"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.add(skewed_df.unionByName(attempts(spark), allowMissingColumns=True))
    row_counts = [row.captures for row in table.index().collect()]
    assert (
        sum(row_counts) == table.read().distinct().count() == 6001
        and max(row_counts) < 2000
    )


def test_deduplication_deletes_and_index_summaries(spark, tmp_path):
    table = CaptureTable(spark, str(tmp_path), summary_every=2)
    empty_df = attempts(spark)
    assert collect_capture_keys(table.read()) == []
    table.add(attempts(spark, (1, 1), (1, 1), (1, 3), (2, 1)))
    table.add(attempts(spark, (1, 2), (1, 3)))
    table.add(attempts(spark, (3, 1)))
    run_3_files = get_input_files(table.holding(attempts(spark, (3, 1))))
    corrupt_files(run_3_files)
    table.add(attempts(spark, (2, 1)))
    table.remove(attempts(spark, (3, 0)), attempts(spark, (1, 3)))
    table.remove(empty_df, empty_df)
    assert collect_capture_keys(table.read()) == [(1, 1), (1, 2), (2, 1)]
    assert len({file.parent for file in get_input_files(table.index())}) <= 2

    retired_files = {Path(row.path) for row in table.retired_files().collect()}
    assert (
        len(retired_files) == 2
        and run_3_files < retired_files
        and not retired_files & get_input_files(table.read())
    )


def test_add_rejects_plain_parquet_table(spark, tmp_path):
    with pytest.raises(ValueError, match="plain table"):
        CaptureTable(spark, f"{make_hb_feed(tmp_path).path}/captures.parquet").add(
            attempts(spark, (1, 1))
        )


@pytest.mark.parametrize("step", ["_write", "add"])
def test_reloading_batch_after_crash_is_idempotent(spark, tmp_path, monkeypatch, step):
    loader = CaptureLoader(
        CaptureTable(spark, str(tmp_path / "table")), str(tmp_path / "landing")
    )
    rows = [capture(1, seconds=0.000123, body='a\r\n"😡"'), capture(2, None, run_id=9)]
    # The last two lines are deliberately invalid: truncated JSON and a record with missing fields.
    upload_captures(
        tmp_path / "landing",
        "first",
        rows + rows[:1],
        '{"capture_id": 3, "sou',
        '{"capture_id": 3}',
    )
    crash_once_after(monkeypatch, CaptureTable, step)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        loader.catch_up()
    loader.catch_up()
    assert_rows_equal(loader.result(), rows)
    assert dict(loader.line_counts().collect()) == {1: 2, 9: 1}
    assert sorted(
        (row.flaw, row.line_count) for row in loader.quarantine().collect()
    ) == [
        ("incomplete", 1),
        ("malformed", 1),
    ]


def test_gzip_uploads_are_loaded_into_compressed_files(spark, tmp_path):
    rows = [capture(1, body="ığ" * 100), capture(2)]
    landing_dir = tmp_path / "landing"
    upload_captures(landing_dir, "plain", rows[1:])
    (landing_dir / "packed.gz").write_bytes(
        gzip.compress(json.dumps(rows[0], default=str).encode())
    )
    loader = CaptureLoader(
        CaptureTable(spark, str(tmp_path / "table")), str(landing_dir)
    )
    loader.catch_up()
    assert_rows_equal(loader.result(), rows)
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in get_input_files(loader.result())
    } == {"ZSTD"}


def test_stream_processes_new_files_exactly_once_across_restart(spark, tmp_path):
    input_tables = make_hb_feed(
        tmp_path / "data",
        (5, [make_hb_page(4)]),
        (9, [make_hb_page(8), make_hb_page(7, 4)]),
        (12, [make_hb_page(11, 8)]),
    )
    captures_by_run = grouped(input_tables.rows["captures"], lambda row: row["run_id"])
    landing_dir = tmp_path / "landing"
    runs_dir = tmp_path / "runs"
    runs_dir.mkdir()

    def start_stream():
        loader = CaptureLoader(
            CaptureTable(spark, str(tmp_path / "table")), str(landing_dir)
        )
        collector = LandingCollector(
            Dataset(spark, input_tables.path, str(tmp_path / "store")), loader, ["hb"]
        )
        return collector, collector.start(
            spark.readStream.schema(schemas.RUNS_SCHEMA).parquet(str(runs_dir)),
            "200 milliseconds",
        )

    def publish_run_and_collect(run_id):
        pq.write_table(
            pa.Table.from_pylist([input_tables.rows["runs"][run_id - 1]]),
            runs_dir / "_partial",
        )
        (runs_dir / "_partial").rename(runs_dir / f"{run_id}.parquet")
        # Wait twice: the first call may return after a directory listing that started before the file existed.
        query.processAllAvailable()
        query.processAllAvailable()
        return sorted(
            (row.run_id, row.review_date.day) for row in collector.result().collect()
        )

    collector, query = start_stream()
    try:
        upload_captures(landing_dir, "a", captures_by_run[1] + captures_by_run[2][:2])
        assert publish_run_and_collect(1) == [(1, 4)]
        query.stop()
        upload_captures(landing_dir, "b", captures_by_run[2][1:])
        collector, query = start_stream()
        assert publish_run_and_collect(2) == [(1, 4), (2, 7), (2, 8)]
        corrupt_files(tmp_path.glob("table/data/*/*.parquet"))
        upload_captures(landing_dir, "c", captures_by_run[3] * 2)
        assert publish_run_and_collect(3) == [(1, 4), (2, 7), (2, 8), (3, 11)]
    finally:
        query.stop()


def test_capture_retention(spark, tables, tmp_path):
    rows = tables.rows
    runs_by_id = {run["run_id"]: run for run in tables.rows["runs"]}
    committed_runs = rows["checkpoints"] + [
        crawl.run for crawl in tables.collection().visits if crawl.succeeds
    ]
    latest_run_by_feed = {
        run["feed_id"]: run["run_id"]
        for run in sorted(committed_runs, key=lambda run: run["run_id"])
    }
    unique_captures = {
        (row["run_id"], row["capture_id"]): row for row in rows["captures"]
    }.values()
    responses_by_run = grouped(
        responses(unique_captures).values(), lambda row: row["run_id"]
    )
    expected_reports = []
    retained_captures = []
    for run_id, before in grouped(unique_captures, lambda row: row["run_id"]).items():
        if run_id not in runs_by_id:
            state, after = "unfinished", before
        elif run_id > (
            latest_run_id := latest_run_by_feed.get(
                runs_by_id[run_id]["feed_id"], -(2**63)
            )
        ):
            state, after = "pending", before
        else:
            state, after = (
                ("recent", responses_by_run.get(run_id, []))
                if run_id == latest_run_id
                else ("expired", [])
            )
        report = {"run_id": run_id, "state": state}
        for suffix, captures in [("before", before), ("after", after)]:
            report |= {
                f"attempts_{suffix}": len(captures),
                f"chars_{suffix}": sum(len(row["body"] or "") for row in captures),
            }
        expected_reports.append(report)
        retained_captures += after
    assert_rows_equal(
        capture_retention(spark, tables.path, str(tmp_path)), expected_reports
    )
    assert_rows_equal(
        CaptureTable(spark, str(tmp_path / "captures")).read(), retained_captures
    )


def test_retention_is_crash_safe_idempotent_and_keeps_recent_runs_replayable(
    spark, tmp_path, monkeypatch
):
    input_tables = make_hb_feed(
        tmp_path / "data",
        *((day, [make_hb_page(day - 1)]) for day in (3, 6, 9)),
        (12, ["cut {"]),
    )
    retries = [
        row | {"capture_id": 100 + row["capture_id"], "body": make_hb_page(1)}
        for row in input_tables.rows["captures"]
    ]
    table = CaptureTable(spark, str(tmp_path / "table"))
    table.add(
        spark.createDataFrame(
            input_tables.rows["captures"] + retries, schemas.CAPTURES_SCHEMA
        )
    )
    dataset = Dataset(spark, input_tables.path, str(tmp_path / "store")).using(
        captures=table
    )
    ingest(dataset, ["hb"])
    stored_reviews = sorted(dataset.store.reviews().collect())

    crash_once_after(monkeypatch, CaptureTable, "_write")
    with pytest.raises(ConnectionError):
        apply_capture_retention(table, dataset.runs, dataset.store, 2)
    assert table.read().count() == 16
    states_df = apply_capture_retention(table, dataset.runs, dataset.store, 2)
    assert dict(states_df.collect()) == {
        1: "expired",
        2: "recent",
        3: "recent",
        4: "pending",
    }
    assert dict(table.read().groupBy("run_id").count().collect()) == {2: 2, 3: 2, 4: 4}

    paths_before_rerun = set(tmp_path.rglob("*"))
    apply_capture_retention(table, dataset.runs, dataset.store, 2)
    assert set(tmp_path.rglob("*")) == paths_before_rerun
    assert (
        sorted(dataset.store.reviews(replay_runs(dataset, dataset.runs)).collect())
        == stored_reviews[1:]
    )
    assert sorted(dataset.store.reviews().collect()) == stored_reviews
