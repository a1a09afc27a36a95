"""Derive run and feed state from checkpoints.

A run is *committed* if it has a checkpoint, *pending* if it is later than every committed run of its feed,
and otherwise *abandoned*. A feed's *cutoff* is the date up to which its reviews are considered collected.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelftalk.functions.dates import iso_date
from shelftalk.operators.joins import as_of_join, lookup_join

COMMITTED = "committed"
PENDING = "pending"
ABANDONED = "abandoned"
DEFAULT_CUTOFF = "1900-01-01"
_CHANGE_ORDER = ["run_id", "revision"]


def cutoff_or_default(cutoff: Column | str) -> Column:
    """Replace a null cutoff with the default, which filters out no reviews."""
    return F.coalesce(cutoff, F.lit(DEFAULT_CUTOFF).cast("date"))


def read_cutoff(text: Column) -> Column:
    """Parse a checkpoint's cutoff. Cutoffs can be edited manually; anything but a plain date resets the feed."""
    return cutoff_or_default(
        F.when(F.length(text) == len("yyyy-MM-dd"), iso_date(text))
    )


def _latest_cutoff() -> Column:
    """Aggregate to the cutoff of the group's latest run, or to the latest manual override after that run."""
    return F.max(
        F.struct("run_id", "revision", read_cutoff(F.col("cutoff")).alias("day"))
    )["day"].alias("cutoff")


def previous_runs_window() -> WindowSpec:
    """Return a window over a feed's earlier runs. Runs of a feed are sequential, so elapsed time bounds its size."""
    return (
        Window.partitionBy("feed_id")
        .orderBy("run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def feed_cutoffs(checkpoints: DataFrame) -> DataFrame:
    """Return the ``last_run_id`` and ``cutoff`` of each feed that has a checkpoint."""
    return checkpoints.groupBy("feed_id").agg(
        F.max("run_id").alias("last_run_id"), _latest_cutoff()
    )


def pending_runs(runs: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the runs not yet collected, each with its feed's current ``cutoff``."""
    return (
        lookup_join(runs, feed_cutoffs(checkpoints), ["feed_id"], "left")
        .filter(
            F.col("last_run_id").isNull() | (F.col("run_id") > F.col("last_run_id"))
        )
        .select(*runs.columns, cutoff_or_default("cutoff").alias("cutoff"))
    )


def _cutoff_changes(checkpoints: DataFrame) -> DataFrame:
    """Deduplicate cutoff changes. A manual override has a ``revision`` and the preceding ``run_id``, if any."""
    changes = checkpoints.filter(F.isnotnull("feed_id")).groupBy(
        "feed_id", *_CHANGE_ORDER
    )
    return changes.agg(F.max(read_cutoff(F.col("cutoff"))).alias("cutoff"))


def cutoff_entries(checkpoints: DataFrame) -> DataFrame:
    """Return each feed's cutoff history: 1-based ``entry_no``, ``cause``, ``run_id``, and the old and new cutoff.

    The cause is ``run`` for a committed run, or ``hand`` for a manual override (null ``run_id``). Replays add no entry.
    """
    feed_window = Window.partitionBy("feed_id").orderBy(*_CHANGE_ORDER)
    is_manual = F.isnotnull("revision")
    return _cutoff_changes(checkpoints).select(
        "feed_id",
        F.row_number().over(feed_window).alias("entry_no"),
        F.when(is_manual, "hand").otherwise("run").alias("cause"),
        F.when(~is_manual, F.col("run_id")).alias("run_id"),
        cutoff_or_default(F.lag("cutoff").over(feed_window)).alias("cutoff_before"),
        "cutoff",
    )


def run_states(runs: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return each run's ``state``, the previous committed run, and its feed's ``cutoff`` as of that run.

    The cutoff comes from the feed's latest history entry before the run, whether a run or a manual override set it.
    """
    committed = (
        checkpoints.filter(F.isnull("revision"))
        .select("run_id", F.col("run_id").alias("mark"))
        .distinct()
    )
    state = (
        F.when(F.isnotnull("mark"), COMMITTED)
        .when(
            F.col("run_id") < F.max("mark").over(Window.partitionBy("feed_id")),
            ABANDONED,
        )
        .otherwise(PENDING)
    )
    flagged_runs = runs.select("run_id", "feed_id").join(committed, "run_id", "left")
    return as_of_join(
        flagged_runs,
        _cutoff_changes(checkpoints),
        "previous",
        ["feed_id"],
        _CHANGE_ORDER,
    ).select(
        "run_id",
        "feed_id",
        state.alias("state"),
        F.col("previous.run_id").alias("previous_run_id"),
        cutoff_or_default("previous.cutoff").alias("cutoff"),
    )
