"""Collect, export and analyse marketplace reviews."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk import files, schemas
from shelftalk.collection.ingest import ingest, summarize_attempt
from shelftalk.collection.policy import CollectionPolicy
from shelftalk.collection.replay import replay_runs
from shelftalk.collection.retention import apply_capture_retention
from shelftalk.plans.collection.repairs import get_cutoff_history
from shelftalk.plans.registry import discover_jobs
from shelftalk.sites import SITE_CODES
from shelftalk.sources.captures import CaptureTable
from shelftalk.sources.changes import get_changes_since, get_version_history
from shelftalk.sources.csv_export import export_incremental, write_csv
from shelftalk.sources.dataset import Dataset, open_with_writable_store
from shelftalk.sources.row_numbers import SiteRowNumbers
from shelftalk.sources.sheets import backfill_sheets
from shelftalk.sources.store import ReviewStore
from shelftalk.streaming.landing import CaptureLoader, LandingCollector
from shelftalk.streaming.reviews import RunCollector
from shelftalk.workspace import scratch_scope

_MAX_ROWS_SHOWN = 20


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("shelftalk")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_ROWS_SHOWN, truncate=60)


def _open_dataset(options: Namespace) -> Dataset:
    spark = _get_spark_session()
    data = Dataset(spark, options.data)
    if options.store:
        data = open_with_writable_store(
            spark, options.data, options.store, inherit_reviews=True
        )
    return (
        data.using(captures=CaptureTable(spark, options.captures))
        if options.captures
        else data
    )


def _open_existing_store(options: Namespace) -> ReviewStore:
    """Open the store at the requested version. A missing path raises instead of silently giving an empty result."""
    if not files.exists(_get_spark_session(), options.store):
        raise FileNotFoundError(options.store)
    store = ReviewStore(_get_spark_session(), options.store)
    return store.at(store.version() if options.version is None else options.version)


def _get_capture_table(data: Dataset) -> CaptureTable:
    return data.capture_table() or CaptureTable(data.spark, data.path("captures"))


def _collect(options: Namespace) -> None:
    data = _open_dataset(options)
    policy = CollectionPolicy(options.lossless, options.allow_rejects)
    collector = RunCollector(data, options.sites, policy)
    if options.landing:
        loader = CaptureLoader(_get_capture_table(data), options.landing)
        collector = LandingCollector(data, loader, options.sites, policy)
        # Snapshot the runs before listing the uploads, so that every run has all of its pages.
        data = data.using(captures=loader.table, runs=data.runs)
        loader.catch_up()
    if options.follow:
        runs_stream = data.spark.readStream.schema(schemas.RUNS_SCHEMA).parquet(
            data.path("runs")
        )
        collector.start(runs_stream, options.follow).awaitTermination()
    else:
        _write_or_show(
            summarize_attempt(data, ingest(data, options.sites, policy), options.sites),
            options.output,
        )


def _set_cutoff(options: Namespace) -> None:
    data = _open_dataset(options)
    feeds = data.feeds.filter(F.col("feed_id").isin(options.feeds))
    if unknown_ids := set(options.feeds) - {feed.feed_id for feed in feeds.collect()}:
        raise SystemExit(f"no such feeds: {sorted(unknown_ids)}")
    data.store.set_cutoffs(feeds.withColumn("cutoff", F.lit(options.date)))


def _replay(options: Namespace) -> None:
    data = _open_dataset(options)
    runs = (
        data.runs.filter(F.col("run_id").isin(options.runs))
        if options.runs
        else data.runs
    )
    replay_runs(data, runs, CollectionPolicy(lossless=options.lossless))


def _backfill(options: Namespace) -> None:
    data = _open_dataset(options)
    backfill_sheets(data.sheet_rows, data.store)


def _load(options: Namespace) -> None:
    loader = CaptureLoader(
        CaptureTable(_get_spark_session(), options.table), options.landing
    )
    loader.catch_up()
    if options.follow:
        loader.start(loader.uploads(), options.follow).awaitTermination()
    _write_or_show(loader.quarantine(), options.output)


def _apply_retention(options: Namespace) -> None:
    data = _open_dataset(options)
    table = _get_capture_table(data)
    table.require_writable()
    apply_capture_retention(table, data.runs, data.store, options.keep_runs)
    if options.compact:
        table.compact()
    _write_or_show(table.retired_files(), options.output)


def _history(options: Namespace) -> None:
    entries = get_cutoff_history(_open_existing_store(options))
    selected_entries = (
        entries.filter(F.col("feed_id").isin(options.feeds))
        if options.feeds
        else entries
    )
    _write_or_show(selected_entries.orderBy("feed_id", "entry_no"), options.output)


def _list_versions(options: Namespace) -> None:
    _write_or_show(
        get_version_history(_open_existing_store(options)).orderBy(F.desc("version")),
        options.output,
    )


def _show_changes(options: Namespace) -> None:
    store = _open_existing_store(options)
    _write_or_show(get_changes_since(store, options.since), options.output)
    print(f"changes from version {options.since} to version {store.version()}")


def _branch(options: Namespace) -> None:
    ReviewStore(_get_spark_session(), options.new_store).continue_from(
        _open_existing_store(options)
    )


def _number(options: Namespace) -> None:
    row_numbers = SiteRowNumbers(ReviewStore(_get_spark_session(), options.store))
    row_numbers.extend()
    _write_or_show(row_numbers.read(), options.output)


def _merge(options: Namespace) -> None:
    ReviewStore(_get_spark_session(), options.store).merge_small_commits(options.fan_in)


def _export(options: Namespace) -> None:
    store = _open_existing_store(options)
    if options.append:
        export_incremental(store, options.output, options.sites)
    else:
        write_csv(
            store.reviews().filter(F.col("source").isin(*options.sites)),
            options.output,
            sites=options.sites,
        )


def _run_job(options: Namespace) -> None:
    with scratch_scope(_get_spark_session()):
        _write_or_show(
            discover_jobs()[options.job](_get_spark_session(), options.data),
            options.output,
        )


def _list_jobs(_options: Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shelftalk", description=__doc__)
    parser.set_defaults(captures=None, version=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    data_arg = {"help": "the folder of input tables"}
    store_arg = {
        "help": "keep the store here; it continues the data folder's, which is read in place"
    }
    captures_arg = {
        "metavar": "TABLE",
        "help": "the capture table that 'load' fills, if it is not the data folder's",
    }
    sites_arg = {
        "nargs": "+",
        "choices": SITE_CODES,
        "default": SITE_CODES,
        "help": "default: all",
    }
    output_arg = {
        "help": f"write the result here as Parquet instead of showing {_MAX_ROWS_SHOWN} rows"
    }
    version_arg = {
        "type": int,
        "help": "read the store as it was after this many commits; default: all",
    }

    collect = subparsers.add_parser(
        "collect", help="store the new reviews of pending runs"
    )
    collect.add_argument("data", **data_arg)
    collect.add_argument("--store", **store_arg)
    collect.add_argument("--sites", **sites_arg)
    collect.add_argument(
        "--lossless",
        action="store_true",
        help="keep same-day and out-of-order reviews too",
    )
    collect.add_argument(
        "--allow-rejects", action="store_true", help="commit runs in spite of bad pages"
    )
    collect.add_argument("--output", **output_arg)
    collect.add_argument("--captures", **captures_arg)
    collect.add_argument(
        "--landing",
        metavar="FOLDER",
        help="first add the files uploaded here to the capture table",
    )
    collect.add_argument(
        "--follow",
        metavar="INTERVAL",
        help="keep looking for new runs, e.g. '10 minutes'",
    )
    collect.set_defaults(command=_collect)

    cutoff = subparsers.add_parser(
        "cutoff", help="make feeds go on from a date of your choice"
    )
    cutoff.add_argument("data", **data_arg)
    cutoff.add_argument(
        "date", type=date.fromisoformat, help="reviews after this day count as new"
    )
    cutoff.add_argument("--feeds", nargs="+", type=int, required=True)
    cutoff.add_argument("--store", **store_arg)
    cutoff.set_defaults(command=_set_cutoff)

    replay = subparsers.add_parser(
        "replay", help="parse committed runs again and replace their rows"
    )
    replay.add_argument("data", **data_arg)
    replay.add_argument("--runs", nargs="+", type=int, help="default: all")
    replay.add_argument(
        "--lossless",
        action="store_true",
        help="for runs that were collected with this option",
    )
    replay.add_argument("--store", **store_arg)
    replay.add_argument("--captures", **captures_arg)
    replay.set_defaults(command=_replay)

    backfill = subparsers.add_parser(
        "backfill", help="add the reviews of old spreadsheets to the store"
    )
    backfill.add_argument("data", **data_arg)
    backfill.add_argument("--store", **store_arg)
    backfill.set_defaults(command=_backfill)

    load = subparsers.add_parser(
        "load",
        help="add newly landed JSON-lines files to a capture table; show bad lines",
    )
    load.add_argument("landing", help="the folder of uploaded files")
    load.add_argument(
        "table", help="the folder of the capture table, which is created on first use"
    )
    load.add_argument(
        "--follow",
        metavar="INTERVAL",
        help="keep looking for new files, e.g. '1 minute'",
    )
    load.add_argument("--output", **output_arg)
    load.set_defaults(command=_load)

    thin = subparsers.add_parser(
        "thin",
        help="drop captures that no run needs any more; list the files to delete",
    )
    thin.add_argument("data", **data_arg)
    thin.add_argument(
        "--keep-runs",
        type=int,
        default=1,
        help="committed runs per feed that stay replayable",
    )
    thin.add_argument(
        "--compact",
        action="store_true",
        help="also merge the small files that uploads leave",
    )
    thin.add_argument("--store", **store_arg)
    thin.add_argument("--captures", **captures_arg)
    thin.add_argument("--output", **output_arg)
    thin.set_defaults(command=_apply_retention)

    history = subparsers.add_parser(
        "history", help="show how the cutoffs of feeds came about"
    )
    history.add_argument("store", help="the folder of the store")
    history.add_argument("--feeds", nargs="+", type=int, help="default: all")
    history.add_argument("--version", **version_arg)
    history.add_argument("--output", **output_arg)
    history.set_defaults(command=_history)

    versions = subparsers.add_parser(
        "versions",
        help="show what each commit of a store added and replaced, newest first",
    )
    versions.add_argument("store", help="the folder of the store")
    versions.add_argument("--output", **output_arg)
    versions.set_defaults(command=_list_versions)

    changes = subparsers.add_parser(
        "changes", help="list the reviews inserted, updated and deleted since a version"
    )
    changes.add_argument("store", help="the folder of the store")
    changes.add_argument(
        "--since",
        type=int,
        required=True,
        help="the version that your copy has reached",
    )
    changes.add_argument("--version", **version_arg)
    changes.add_argument("--output", **output_arg)
    changes.set_defaults(command=_show_changes)

    branch = subparsers.add_parser(
        "branch",
        help="start a new store from a version of another, without copying reviews",
    )
    branch.add_argument(
        "store", help="the folder of the store, which must stay where it is"
    )
    branch.add_argument("new_store", help="the folder of the new store")
    branch.add_argument("--version", **version_arg)
    branch.set_defaults(command=_branch)

    number = subparsers.add_parser(
        "number", help="give new reviews their lasting row numbers within their site"
    )
    number.add_argument("store", help="the folder of the store")
    number.add_argument("--output", **output_arg)
    number.set_defaults(command=_number)

    merge = subparsers.add_parser(
        "merge",
        help="copy a store's many small commits into few files, for quicker reading",
    )
    merge.add_argument("store", help="the folder of the store")
    merge.add_argument(
        "--fan-in",
        type=int,
        default=16,
        help="how many commits, or earlier copies, make one copy",
    )
    merge.set_defaults(command=_merge)

    export = subparsers.add_parser(
        "export", help="write the stored reviews as CSV, one folder per site"
    )
    export.add_argument("store", help="the folder of the store")
    export.add_argument("output", help="a new folder for the files")
    export.add_argument("--sites", **sites_arg)
    export.add_argument("--version", **version_arg)
    export.add_argument(
        "--append",
        action="store_true",
        help="start a growing export, or add the runs that it lacks",
    )
    export.set_defaults(command=_export)

    run = subparsers.add_parser("run", help="run one of the ready-made jobs")
    run.add_argument(
        "job",
        choices=sorted(discover_jobs()),
        metavar="job",
        help="a name that 'jobs' lists",
    )
    run.add_argument("data", **data_arg)
    run.add_argument("--output", **output_arg)
    run.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(options)
