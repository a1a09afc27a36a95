"""The append-only review store.

::

    <root>/_commits/                              ordered log of committed attempts
    <root>/reviews/attempt=<n>/source=<site>/     review rows
    <root>/checkpoints/attempt=<n>/               one commit marker per run stored by attempt <n>
    <root>/ledger/attempt=<n>/part=sizes/         row counts per run
    <root>/ledger/attempt=<n>/part=hidden/        tombstones for runs it replaced, or wrote without a commit marker
    <root>/rejects.parquet/attempt=<n>/           quarantined pages, entries and reviews
    <root>/merged/                                compacted copies of small attempts

Each write attempt creates its own folders and then appends one entry to the commit log. Readers open only the folders
of committed attempts and exclude tombstoned runs, so they never scan for orphaned files. Files are never rewritten or
deleted. Writers use optimistic concurrency control: if two modify the same feed, the later commit is rejected.
The first ``n`` commits form *version* ``n`` of the store, which remains readable indefinitely.

A checkpoint with a ``revision`` is not a commit marker, but a manual cutoff override set after the feed's last run.
Plain ``reviews.parquet`` and ``checkpoints.parquet`` tables can be opened as a read-only store.
"""

from copy import copy
from itertools import accumulate
from secrets import randbelow

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk import files, schemas
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.partitions import union_all
from shelftalk.sources.commit_log import CommitLog
from shelftalk.sources.merges import MergedCopies

ROWS_PER_FILE = 2_000_000
_ATTEMPT_KEY = ["run_id", "attempt"]
_REVIEWS = "reviews"
_CHECKPOINTS = "checkpoints"
_SIZES = "sizes"
_HIDDEN = "hidden"
_SCHEMAS = {
    _REVIEWS: f"{schemas.REVIEWS_SCHEMA}, attempt bigint",
    _CHECKPOINTS: f"{schemas.CHECKPOINTS_SCHEMA}, revision bigint, attempt bigint",
    _SIZES: "run_id bigint, attempt bigint, source string, stored_rows bigint",
    _HIDDEN: "run_id bigint, attempt bigint",
}
# An attempt id is this value times the number of commits seen, plus a random offset, so it needs no clock.
_ATTEMPT_IDS_PER_COMMIT = 10**9


class ReviewStore:
    """The reviews, checkpoints and quarantine tables under one root. A missing store reads as empty.

    Each returned DataFrame is a snapshot of the commits that existed when it was created.
    """

    def __init__(
        self, spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.root = root
        self._rows_per_file = rows_per_file
        self._log = CommitLog(spark, root)
        self._merges = MergedCopies(spark, f"{root}/merged")

    def is_started(self) -> bool:
        """Return whether the store is initialized, either by a commit or from a base store."""
        return self._log.exists()

    def version(self) -> int:
        """Return the number of commits. All commits inherited from a base store count as one."""
        return self._log.length()

    def at(self, version: int) -> "ReviewStore":
        """Return a read-only snapshot at ``version``. Its tables stay consistent regardless of later commits."""
        snapshot = copy(self)
        snapshot._log = self._log.until(version)
        return snapshot

    def attempts(self) -> list[int]:
        """Return the committed attempt ids in order. If there is a base store, the first id represents all of it."""
        return [commit["attempt"] for commit in self._log.entries()]

    def stream_commits(self) -> DataFrame:
        """Stream each committed ``attempt``. Its rows and checkpoints are fully written by the time it is emitted."""
        return self._log.stream("attempt bigint")

    def checkpoints(self, *attempts: int) -> DataFrame:
        """Return commit markers and cutoff overrides with their ``attempt``, optionally filtered to ``attempts``."""
        if not attempts:
            return self._whole(_CHECKPOINTS)
        return self._table(
            _CHECKPOINTS,
            [commit for commit in self._log.entries() if commit["attempt"] in attempts],
        )

    def marks(self, *attempts: int) -> DataFrame:
        """Return each committed run with its ``feed_id`` and latest ``attempt``, optionally among ``attempts`` only."""
        markers = self.checkpoints(*attempts).filter(F.isnull("revision"))
        return markers.groupBy("run_id", "feed_id").agg(
            F.max("attempt").alias("attempt")
        )

    def rows_marked(self, markers: DataFrame) -> DataFrame:
        """Return the rows that each committed ``attempt`` wrote for its ``run_id``, even if since superseded.

        ``markers`` is evaluated eagerly. Only the folders of its attempts are listed, in this store or a base store.
        """
        attempts = {
            row.attempt for row in markers.select("attempt").distinct().collect()
        }  # at most one per commit
        return lookup_join(
            self._written_by(attempts),
            markers.select(_ATTEMPT_KEY),
            _ATTEMPT_KEY,
            "left_semi",
        )

    def written_rows(self) -> DataFrame:
        """Return every review row on disk with its ``attempt``, including orphaned rows from aborted attempts."""
        own_rows = self._scan(
            _REVIEWS, files.glob(self.spark, f"{self.root}/{_REVIEWS}")
        )
        if not (commits := self._log.entries()):
            return self._whole(_REVIEWS).unionByName(own_rows)
        return union_all(
            [
                *(base.written_rows() for base in self._bases(_REVIEWS, commits)),
                own_rows,
            ]
        )

    def live_rows(self) -> DataFrame:
        """Return the written rows, excluding those superseded by another attempt that committed the same run."""
        markers = self.marks().select("run_id", F.col("attempt").alias("committed_by"))
        is_live = F.col("attempt") == F.coalesce("committed_by", "attempt")
        return (
            lookup_join(self.written_rows(), markers, ["run_id"], "left")
            .filter(is_live)
            .drop("committed_by")
        )

    def reviews(self, *attempts: int) -> DataFrame:
        """Return the reviews of committed runs, optionally only those added by ``attempts``.

        The result is lazy. It is joined only with the tombstones, which cover the runs aborted or replayed since the
        last vacuum. Plain tables have no ledger, so they are joined with all their commit markers.
        """
        commits = self._log.entries()
        if not commits and not attempts:
            markers = _get_committed_attempts(self.checkpoints())
            return lookup_join(
                self._whole(_REVIEWS), markers, _ATTEMPT_KEY, "left_semi"
            ).select(*schemas.REVIEW_COLUMNS)
        selected = [
            commit
            for commit in commits
            if not attempts or commit["attempt"] in attempts
        ]
        rows = self._table(_REVIEWS, selected)
        log_tail = commits[selected[0]["number"] - 1 :] if selected else []
        if any(
            _HIDDEN in commit["written"] + commit["inherited"] for commit in log_tail
        ):
            rows = lookup_join(
                rows, self._table(_HIDDEN, log_tail), _ATTEMPT_KEY, "left_anti"
            )
        return rows.select(*schemas.REVIEW_COLUMNS)

    def reviews_with_feed(self) -> DataFrame:
        """Return the stored reviews with their run's ``feed_id`` and ``attempt``. Imported reviews have no feed."""
        markers = self.marks()
        return lookup_join(self._whole(_REVIEWS), markers, _ATTEMPT_KEY)

    def run_sizes(self) -> DataFrame:
        """Return each committed run with its ``feed_id``, ``attempt`` and ``stored_rows`` per ``source``."""
        return (
            self.marks()
            .join(self._whole(_SIZES), _ATTEMPT_KEY, "left")
            .fillna(0, "stored_rows")
        )

    def run_history(self) -> DataFrame:
        """Return ``stored_rows`` for every committed ``run_id`` and ``attempt``, including superseded attempts."""
        sizes = (
            _get_committed_attempts(self.checkpoints())
            .distinct()
            .join(self._whole(_SIZES), _ATTEMPT_KEY, "left")
        )
        return sizes.groupBy(*_ATTEMPT_KEY).agg(
            F.zeroifnull(F.sum("stored_rows")).alias("stored_rows")
        )

    def rejects(self) -> DataFrame:
        """Return the quarantined rejects, each with the ``attempt`` that first recorded it."""
        reader = self.spark.read.schema(f"{schemas.REJECTS_SCHEMA}, attempt bigint")
        return reader.parquet(*files.glob(self.spark, f"{self.root}/rejects.parquet"))

    def begin(self) -> int:
        """Allocate an id for a new write attempt. Call this before reading any data that the attempt depends on."""
        self._log.require_open()
        if files.exists(self.spark, table_path := f"{self.root}/reviews.parquet"):
            raise ValueError(
                f"{table_path} is a plain table; continue it in a new store before adding to it"
            )
        return _generate_attempt_id(_get_commit_depth(self._log.entries()))

    def append(self, attempt: int, reviews: DataFrame) -> None:
        """Write an attempt's review rows. They are not visible to readers until :meth:`commit`."""
        writer = reviews.select(*schemas.REVIEW_COLUMNS).write.option(
            "maxRecordsPerFile", self._rows_per_file
        )
        writer.partitionBy("source").parquet(self._folder(_REVIEWS, attempt))

    def commit(self, attempt: int, checkpoints: DataFrame) -> None:
        """Atomically commit an attempt's runs. Fails if any of their feeds has changed since the attempt began."""
        self._publish(
            attempt,
            checkpoints.select("run_id", "feed_id", F.col("cutoff").cast("string")),
        )

    def recommit(self, attempt: int, runs: DataFrame) -> None:
        """Atomically replace the rows of already committed ``runs`` with this attempt's rows. Cutoffs are unchanged."""
        markers = (
            self.checkpoints()
            .filter(F.isnull("revision"))
            .join(runs, "run_id", "left_semi")
        )
        self._publish(attempt, markers.drop("attempt").distinct())

    def set_cutoffs(self, cutoffs: DataFrame) -> None:
        """Override the ``cutoff`` each ``feed_id`` resumes from, earlier or later. Runs and reviews are unaffected."""
        overrides = cutoffs.select(
            F.col("feed_id").cast("long"), F.col("cutoff").try_cast("date")
        ).distinct()
        is_invalid = (F.count("*") > 1) | (F.count("cutoff") == 0)
        if (
            not overrides.groupBy("feed_id")
            .agg(is_invalid.alias("unclear"))
            .filter("unclear")
            .isEmpty()
        ):
            raise ValueError("give every feed exactly one calendar date")
        attempt = self.begin()
        last_runs = (
            self.checkpoints().groupBy("feed_id").agg(F.max("run_id").alias("run_id"))
        )
        columns = {
            "cutoff": F.col("cutoff").cast("string"),
            "revision": F.lit(attempt).cast("long"),
        }
        self._publish(
            attempt, overrides.join(last_runs, "feed_id", "left").withColumns(columns)
        )

    def quarantine(self, attempt: int, rejects: DataFrame) -> None:
        """Append rejects that are not yet recorded, since a failing run produces the same ones on every retry."""
        if files.exists(self.spark, table_path := f"{self.root}/rejects.parquet"):
            rejects = rejects.join(
                self.rejects(), ["run_id", "url", "pos", "reason"], "left_anti"
            )
        rejects.write.parquet(f"{table_path}/attempt={attempt}")

    def continue_from(self, base: "ReviewStore", *, with_reviews: bool = True) -> None:
        """Initialize a new store as a shallow clone of a base store or snapshot, whose files are read in place.

        Later commits to the base are not visible here. Plain tables are unversioned and must not change afterwards;
        their ledger is built now, from a single scan of their run ids.
        """
        self._require_new()
        base_root = files.qualify_path(self.spark, base.root)
        commits = base._log.entries()
        if base_root == files.qualify_path(self.spark, self.root):
            return
        attempt = _generate_attempt_id(_get_commit_depth(commits))
        inherited = {_CHECKPOINTS}
        if with_reviews:
            inherited |= {
                _REVIEWS,
                *(
                    table
                    for commit in commits
                    for table in commit["written"] + commit["inherited"]
                ),
            }
        if with_reviews and not commits:
            self._write_ledger(
                attempt, _build_ledger(base._whole(_REVIEWS), base.marks())
            )
        base_metadata = {
            "base": base_root,
            "base_version": len(commits),
            "base_depth": _get_commit_depth(commits),
        }
        self._log.append(
            self._entry(attempt) | base_metadata | {"inherited": sorted(inherited)},
            seen=0,
        )

    def load(self, checkpoints: DataFrame, reviews: DataFrame) -> None:
        """Initialize a new store by copying in existing checkpoints and review rows."""
        self._require_new()
        # Future cutoff overrides must sort after the copied ones.
        max_revision = (
            checkpoints.agg(F.max("revision")).first()[0]
            if "revision" in checkpoints.columns
            else None
        )
        depth = (max_revision or 0) // _ATTEMPT_IDS_PER_COMMIT
        attempt = self.begin() + depth * _ATTEMPT_IDS_PER_COMMIT
        self.append(attempt, reviews)
        self._write_marks(attempt, checkpoints.drop("attempt").distinct())
        self._log.append(self._entry(attempt) | {"base_depth": depth}, seen=0)

    def merge_small_commits(self, fan_in: int = 16, max_bytes: int = 256 << 20) -> None:
        """Compact every ``fan_in`` commits, and then every ``fan_in`` compacted copies, into one folder per table.

        A table is skipped if its span exceeds ``max_bytes``, so the bulk of a large store is never copied. Only spans
        completed since the last call are read. Safe to run concurrently with readers and writers.
        """
        commits = self._log.entries()

        def should_compact(table: str, span_commits: list[dict]) -> bool:
            merged, unmerged = self._folders(table, span_commits)
            cumulative_sizes = accumulate(
                files.size(self.spark, folder) for folder in merged + unmerged
            )
            return len(merged + unmerged) > 1 and all(
                size <= max_bytes for size in cumulative_sizes
            )

        for span in self._merges.open_spans(len(commits), fan_in):
            span_commits = [commits[number - 1] for number in span]
            to_compact = (
                table for table in _SCHEMAS if should_compact(table, span_commits)
            )
            self._merges.add(
                span,
                {
                    table: union_all(self._own_layers(table, span_commits))
                    for table in to_compact
                },
            )

    def _require_new(self) -> None:
        if self.is_started():
            raise ValueError(f"{self.root} already holds a store")

    def _publish(self, attempt: int, checkpoints: DataFrame) -> None:
        feeds = self._write_marks(attempt, checkpoints).select("feed_id")

        def has_feed_conflict(concurrent_commits: list[dict]) -> bool:
            return (
                not self._table(_CHECKPOINTS, concurrent_commits)
                .select("feed_id")
                .intersect(feeds)
                .isEmpty()
            )

        commits = self._log.entries()
        num_concurrent = _get_commit_depth(commits) - attempt // _ATTEMPT_IDS_PER_COMMIT
        self._log.append(
            self._entry(attempt),
            max(0, len(commits) - num_concurrent),
            has_feed_conflict,
        )

    def _write_marks(self, attempt: int, checkpoints: DataFrame) -> DataFrame:
        """Write an attempt's checkpoints, plus its ledger if it wrote reviews. Return the checkpoints as written."""
        checkpoints.write.parquet(self._folder(_CHECKPOINTS, attempt))
        entry = self._entry(attempt)
        written = self._table(_CHECKPOINTS, [entry])
        if _REVIEWS in entry["written"]:
            markers = _get_committed_attempts(written).distinct()
            superseded = _get_committed_attempts(self.checkpoints()).join(
                markers, "run_id", "left_semi"
            )
            ledger = _build_ledger(self._table(_REVIEWS, [entry]), markers)
            self._write_ledger(
                attempt,
                union_all([ledger, superseded.withColumn("part", F.lit(_HIDDEN))]),
            )
        return written

    def _write_ledger(self, attempt: int, ledger: DataFrame) -> None:
        ledger.write.partitionBy("part").parquet(
            self._folder(_SIZES, attempt).rpartition("/")[0]
        )

    def _entry(self, attempt: int) -> dict:
        written_tables = [
            table
            for table in _SCHEMAS
            if files.exists(self.spark, self._folder(table, attempt))
        ]
        return {"attempt": attempt, "written": written_tables, "inherited": []}

    def _folder(self, table: str, attempt: int) -> str:
        if table in (_SIZES, _HIDDEN):
            return f"{self.root}/ledger/attempt={attempt}/part={table}"
        return f"{self.root}/{table}/attempt={attempt}"

    def _bases(self, table: str, commits: list[dict]) -> list["ReviewStore"]:
        def open_base_store(commit: dict) -> ReviewStore:
            base = ReviewStore(self.spark, commit["base"])
            return base.at(commit["base_version"]) if "base_version" in commit else base

        return [
            open_base_store(commit)
            for commit in commits
            if table in commit["inherited"]
        ]

    def _written_by(self, attempts: set[int]) -> DataFrame:
        """Return all review rows of these committed attempts. With no attempts, the optimizer sees an empty plan."""
        empty_df = self._scan(_REVIEWS, []).limit(0)
        if not attempts:
            return empty_df
        if not (commits := self._log.entries()):
            return self._whole(_REVIEWS)
        own_commits = [commit for commit in commits if commit["attempt"] in attempts]
        base_attempts = attempts - {commit["attempt"] for commit in own_commits}
        inherited = (
            base._written_by(base_attempts) for base in self._bases(_REVIEWS, commits)
        )
        return union_all(
            [empty_df, *inherited, *self._own_layers(_REVIEWS, own_commits)]
        )

    def _whole(self, table: str) -> DataFrame:
        """Read a table across all commits. Rows from plain tables are assigned to attempt 0."""
        if commits := self._log.entries():
            return self._table(table, commits)
        if table == _SIZES:
            return _count_rows_by_attempt(self._whole(_REVIEWS))
        return self._scan(
            table, files.glob(self.spark, f"{self.root}/{table}.parquet")
        ).fillna(0, "attempt")

    def _table(self, table: str, commits: list[dict]) -> DataFrame:
        """Read the rows that ``commits`` added to a table."""
        layers = [
            base._whole(table) for base in self._bases(table, commits)
        ] + self._own_layers(table, commits)
        return union_all(layers) if layers else self._scan(table, [])

    def _own_layers(self, table: str, commits: list[dict]) -> list[DataFrame]:
        merged, unmerged = self._folders(table, commits)
        base_path = (
            f"{self.root}/{table}" if table in (_REVIEWS, _CHECKPOINTS) else None
        )
        return [
            self._scan(table, paths, base)
            for paths, base in ((unmerged, base_path), (merged, None))
            if paths
        ]

    def _folders(self, table: str, commits: list[dict]) -> tuple[list[str], list[str]]:
        """Return the compacted folders and the per-attempt folders that hold a table's rows for ``commits``."""
        merged, uncovered = self._merges.cover(table, commits)
        return merged, [
            self._folder(table, commit["attempt"])
            for commit in uncovered
            if table in commit["written"]
        ]

    def _scan(
        self, table: str, paths: list[str], base_path: str | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(_SCHEMAS[table])
        return (reader.option("basePath", base_path) if base_path else reader).parquet(
            *paths
        )


def _get_commit_depth(commits: list[dict]) -> int:
    """Return the total number of commits in a store's history, including those of its ancestor stores."""
    return len(commits) + (commits[0].get("base_depth", 0) if commits else 0)


def _generate_attempt_id(depth: int) -> int:
    return depth * _ATTEMPT_IDS_PER_COMMIT + 1 + randbelow(_ATTEMPT_IDS_PER_COMMIT - 1)


def _get_committed_attempts(checkpoints: DataFrame) -> DataFrame:
    return checkpoints.filter(F.isnull("revision")).select(_ATTEMPT_KEY)


def _count_rows_by_attempt(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_ATTEMPT_KEY, "source").agg(F.count("*").alias("stored_rows"))


def _build_ledger(rows: DataFrame, markers: DataFrame) -> DataFrame:
    """Count rows per run, setting ``part`` to ``hidden`` for runs absent from ``markers``, which must be distinct."""
    committed = markers.select(*_ATTEMPT_KEY, F.lit(_SIZES).alias("part"))
    return (
        _count_rows_by_attempt(rows)
        .join(committed, _ATTEMPT_KEY, "left")
        .fillna(_HIDDEN, "part")
    )


def read_committed_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Read the committed reviews under ``root``. Raises if it is missing, so a bad path cannot give an empty report."""
    if not files.exists(spark, root):
        raise FileNotFoundError(root)
    return ReviewStore(spark, root).reviews()
