"""The capture table: deduplicated fetch attempts, with a file index keyed by run.

::

    <root>/_commits/            the ordered log of committed changes
    <root>/data/<change>/       captures, sorted by run ID and capture ID
    <root>/index/<change>/      one row per run and data file
    <root>/retired/<change>/    tombstones for the files that a rewrite removed from the table

Captures make up nearly all of the data, and a job typically reads only a few runs. Run IDs increase only within a feed,
so neither range nor hash partitioning would colocate a batch of runs. Instead, the index maps each run to its exact
files. A run's pages arrive at about the same time, so it spans few files. Reads never list a data directory.
"""

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftalk import files, schemas
from shelftalk.functions.pruning import MAX_PUSHDOWN_VALUES, isin_with_pushdown
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.partitions import union_all
from shelftalk.schemas import CAPTURE_COLUMNS
from shelftalk.sources.commit_log import CommitLog
from shelftalk.workspace import COMPRESSION_OPTIONS, Workspace

ROWS_PER_FILE = 50_000
CAPTURE_KEY = ["run_id", "capture_id"]
_INDEX_SCHEMA = (
    "run_id bigint, file string, captures bigint, first_id bigint, last_id bigint"
)
_ADDITION = "addition"
_REWRITE = "rewrite"
_SUMMARY = "summary"
MAX_BROADCAST_RUNS = 2_000_000
_ROWS_PER_PAGE = 128


def filter_captures_by_runs(captures: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter captures to the given runs. Evaluates ``runs`` eagerly to push their ID range down to the scan."""
    run_ids = runs.select("run_id")
    run_count, min_id, max_id = run_ids.agg(
        F.count("*"), F.min("run_id"), F.max("run_id")
    ).first()
    pruned = captures.filter(F.col("run_id").between(min_id, max_id))
    return lookup_join(
        pruned,
        F.broadcast(run_ids) if run_count <= MAX_BROADCAST_RUNS else run_ids,
        ["run_id"],
        "left_semi",
    )


def with_copy_ids(df: DataFrame, workspace: Workspace) -> DataFrame:
    """Add a unique ``copy_id`` to distinguish duplicate rows, and materialize the result."""
    return workspace.keep(
        df.withColumn("copy_id", F.monotonically_increasing_id()), "arrived"
    )


class CaptureTable:
    """An indexed table of captures under one root directory. A missing table reads as empty.

    An append may run concurrently with a rewrite. If two appends or two rewrites overlap, the later commit is rejected.
    Every ``summary_every`` commits, the index is consolidated into a single summary table to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rows_per_file: int = ROWS_PER_FILE,
        summary_every: int = 32,
    ):
        self.spark = spark
        self.root = root
        self._rows_per_file = rows_per_file
        self._summary_every = summary_every
        self._log = CommitLog(spark, root)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._log.exists()

    def require_writable(self) -> None:
        """Raise ``ValueError`` if the root contains a plain Parquet table, whose rows an index would hide."""
        if files.is_file(self.spark, self.root) or files.exists(
            self.spark, f"{self.root}/{{*.parquet,*=*}}"
        ):
            raise ValueError(
                f"{self.root} is a plain table; add its rows to a capture table in another folder"
            )

    def index(self) -> DataFrame:
        """Return the ``captures`` count, ``first_id`` and ``last_id`` for each ``run_id`` and ``file``."""
        return self._index(self._log.entries())

    def read(self) -> DataFrame:
        """Read all captures."""
        return self._open(self.index())

    def holding(self, runs: DataFrame) -> DataFrame:
        """Read only the files that contain captures of the given runs.

        For a small batch of runs, a pushed-down filter also skips unrelated Parquet pages. For a large batch, all rows
        of those files are returned; use :func:`filter_captures_by_runs` to drop the other runs.
        """
        df = self._open(lookup_join(self.index(), runs, ["run_id"], "left_semi"))
        run_ids = [
            row[0]
            for row in runs.select("run_id").dropna().take(MAX_PUSHDOWN_VALUES + 1)
        ]
        return (
            df.filter(isin_with_pushdown("run_id", run_ids))
            if len(run_ids) <= MAX_PUSHDOWN_VALUES
            else df
        )

    def notes(self) -> list[dict]:
        """Return the metadata notes attached to appends, in commit order."""
        return [commit["note"] for commit in self._log.entries() if commit.get("note")]

    def retired_files(self) -> DataFrame:
        """Return the ``path`` of every tombstoned file. These are safe to delete once no older reader is running."""
        tombstones = self._layers(
            "retired", "file string", self._log.entries(), _REWRITE
        )
        return tombstones.select(
            F.concat(F.lit(f"{self.root}/data/"), "file").alias("path")
        )

    def add(self, captures: DataFrame, note: dict | None = None) -> None:
        """Deduplicate captures and append those not yet in the table. ``note`` is committed atomically with them.

        The check for existing captures reads only the IDs in files of the same runs, and bodies are shuffled once.
        The input is materialized first, unless it comes from :func:`with_copy_ids`.
        """
        self.require_writable()
        commits = self._log.entries()
        with Workspace(self.spark) as workspace:
            incoming = (
                captures
                if "copy_id" in captures.columns
                else with_copy_ids(captures, workspace)
            )
            new_keys = incoming.groupBy(*CAPTURE_KEY).agg(
                F.min("copy_id").alias("copy_id")
            )
            if commits:
                new_keys = new_keys.join(
                    self._possible_repeats(incoming, self._index(commits)),
                    CAPTURE_KEY,
                    "left_anti",
                )
            # Match each selected row to a marker row in the sort that the write needs anyway, to avoid joining the bodies.
            row_key = [*CAPTURE_KEY, "copy_id"]
            markers = workspace.keep(new_keys, "tickets").withColumn(
                "is_ticket", F.lit(True)
            )
            combined = union_all(
                [incoming.select(*CAPTURE_COLUMNS, "copy_id"), markers]
            ).repartitionByRange(*row_key)
            has_marker = F.max("is_ticket").over(Window.partitionBy(*row_key))
            change_id = self._write(
                combined.withColumn(
                    "admitted", has_marker & F.isnull("is_ticket")
                ).filter("admitted")
            )
        self._commit(
            {"kind": _ADDITION, "change": change_id, "note": note}, len(commits)
        )

    def remove(self, runs: DataFrame, captures: DataFrame) -> None:
        """Atomically delete entire ``runs`` and individual ``captures``, identified by run ID and capture ID.

        Files that contain only deleted runs are dropped without being read. Other affected files are rewritten.
        """
        commits = self._log.entries()
        index = self._index(commits)
        affected_files = union_all(
            [
                lookup_join(index, runs, ["run_id"], "left_semi"),
                _filter_overlapping_ranges(index, _compute_id_ranges(captures)),
            ]
        )

        def read_retained_rows(retired_files: DataFrame) -> DataFrame:
            retained_index = lookup_join(
                index.join(retired_files, "file", "left_semi"),
                runs,
                ["run_id"],
                "left_anti",
            )
            return lookup_join(
                self._open(retained_index), runs, ["run_id"], "left_anti"
            ).join(captures, CAPTURE_KEY, "left_anti")

        self._rewrite(affected_files, read_retained_rows, len(commits))

    def compact(self) -> None:
        """Merge files that are less than a quarter full, such as those from small uploads, to colocate each run's rows."""
        commits = self._log.entries()
        file_counts = (
            self._index(commits)
            .groupBy("file")
            .agg(F.sum("captures").alias("captures"))
        )
        self._rewrite(
            file_counts.filter(4 * F.col("captures") < self._rows_per_file),
            self._open,
            len(commits),
            least_files=2,
        )

    def _rewrite(
        self,
        target_files: DataFrame,
        read_retained_rows: Callable[[DataFrame], DataFrame],
        read_version: int,
        least_files: int = 1,
    ) -> None:
        """Replace each ``file`` in ``target_files`` with new files containing the rows from ``read_retained_rows``."""
        with Workspace(self.spark) as workspace:
            retired_files = workspace.keep(
                target_files.select("file").distinct(), "retired"
            )
            if retired_files.count() < least_files:
                return
            change_id = self._write(
                read_retained_rows(retired_files).orderBy(*CAPTURE_KEY)
            )
            retired_files.write.parquet(f"{self.root}/retired/{change_id}")
        self._commit({"kind": _REWRITE, "change": change_id}, read_version)

    def _possible_repeats(self, incoming: DataFrame, index: DataFrame) -> DataFrame:
        return self._open(
            _filter_overlapping_ranges(index, _compute_id_ranges(incoming))
        ).select(*CAPTURE_KEY)

    def _open(self, index: DataFrame) -> DataFrame:
        """Read the files listed in ``index``. Only file names are collected, as the driver needs them to plan the scan."""
        file_names = index.select("file").distinct().toArrow()["file"].to_pylist()
        return self._scan(f"{self.root}/data/{name}" for name in sorted(file_names))

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(schemas.CAPTURES_SCHEMA).parquet(*paths)

    def _write(self, sorted_df: DataFrame) -> str:
        """Stage captures and their index without committing them, and return the change ID."""
        change_id = uuid4().hex
        data_dir = f"{self.root}/data/{change_id}"
        writer = sorted_df.select(*CAPTURE_COLUMNS).write.options(
            maxRecordsPerFile=self._rows_per_file, **COMPRESSION_OPTIONS
        )
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(data_dir)
        written_df = self._scan([data_dir]).withColumn(
            "file", F.concat(F.lit(f"{change_id}/"), "_metadata.file_name")
        )
        _compute_id_ranges(written_df, "file").write.parquet(
            f"{self.root}/index/{change_id}"
        )
        return change_id

    def _commit(self, entry: dict, read_version: int) -> None:
        self._log.append(
            entry,
            read_version,
            lambda concurrent: any(
                other["kind"] == entry["kind"] for other in concurrent
            ),
        )
        commits = self._log.entries()
        if len(_get_commits_since_summary(commits)) > self._summary_every:
            change_id = uuid4().hex
            self._index(commits).hint("rebalance").write.parquet(
                f"{self.root}/index/{change_id}"
            )
            summary = {"kind": _SUMMARY, "change": change_id, "covers": len(commits)}
            self._log.append(summary, len(commits), lambda _concurrent: False)

    def _index(self, commits: list[dict]) -> DataFrame:
        recent_commits = _get_commits_since_summary(commits)
        index = self._layers(
            "index", _INDEX_SCHEMA, recent_commits, _SUMMARY, _ADDITION, _REWRITE
        )
        if all(commit["kind"] != _REWRITE for commit in recent_commits):
            return index
        return index.join(
            self._layers("retired", "file string", recent_commits, _REWRITE),
            "file",
            "left_anti",
        )

    def _layers(
        self, table: str, schema: str, commits: list[dict], *kinds: str
    ) -> DataFrame:
        paths = (
            f"{self.root}/{table}/{commit['change']}"
            for commit in commits
            if commit["kind"] in kinds
        )
        return self.spark.read.schema(schema).parquet(*paths)


def _get_commits_since_summary(commits: list[dict]) -> list[dict]:
    """Return the latest index summary, if any, followed by the commits that it does not cover."""
    latest_summary = [commit for commit in commits if commit["kind"] == _SUMMARY][-1:]
    later_commits = (
        commits[latest_summary[0]["covers"] :] if latest_summary else commits
    )
    return latest_summary + [
        commit for commit in later_commits if commit["kind"] != _SUMMARY
    ]


def _compute_id_ranges(captures: DataFrame, *keys: str) -> DataFrame:
    bounds = F.min("capture_id").alias("first_id"), F.max("capture_id").alias("last_id")
    return captures.groupBy("run_id", *keys).agg(
        F.count("*").alias("captures"), *bounds
    )


def _filter_overlapping_ranges(index: DataFrame, id_ranges: DataFrame) -> DataFrame:
    """Return the index rows whose capture ID range overlaps the same run's range in ``id_ranges``."""
    bounds = id_ranges.select(
        "run_id", F.col("first_id").alias("low"), F.col("last_id").alias("high")
    )
    return lookup_join(index, bounds, ["run_id"]).filter(
        "first_id <= high AND last_id >= low"
    )
