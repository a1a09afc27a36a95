"""Limit the growth of the capture table by deleting captures no longer needed for collection or replay."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftalk.collection.responses import is_response_candidate
from shelftalk.collection.runs import COMMITTED, PENDING, run_states
from shelftalk.operators.joins import lookup_join
from shelftalk.schemas import PAGE_KEY
from shelftalk.sources.captures import CAPTURE_KEY, CaptureTable
from shelftalk.sources.store import ReviewStore
from shelftalk.workspace import Workspace, materialize

UNFINISHED = "unfinished"
RECENT = "recent"
EXPIRED = "expired"


def retention_states(
    captured_runs: DataFrame, runs: DataFrame, checkpoints: DataFrame, keep_runs: int
) -> DataFrame:
    """Return the retention ``state`` of each ``run_id`` in ``captured_runs``.

    A run is *unfinished* until it appears in ``runs``, then *pending*, then *recent* while it is among its feed's last
    ``keep_runs`` committed runs. All others are *expired*, including failed runs superseded by a later run.
    """
    state = F.col("state")
    latest_first_window = Window.partitionBy("feed_id").orderBy(F.desc("run_id"))
    is_recent = (state == COMMITTED) & (
        F.count_if(state == COMMITTED).over(latest_first_window) <= keep_runs
    )
    known_states = run_states(runs, checkpoints).select(
        "run_id",
        F.when(state == PENDING, PENDING)
        .when(is_recent, RECENT)
        .otherwise(EXPIRED)
        .alias("state"),
    )
    return (
        captured_runs.select("run_id")
        .distinct()
        .join(known_states, "run_id", "left")
        .fillna(UNFINISHED, "state")
    )


def apply_capture_retention(
    table: CaptureTable, runs: DataFrame, store: ReviewStore, keep_runs: int = 1
) -> DataFrame:
    """Delete all captures of expired runs and all but the selected responses of recent runs. Return the run states.

    Only committed checkpoints make a run recent or expired, and the table is updated in a single commit, so the job is
    safe to interrupt. Deletes are planned from the index and narrow columns; bodies are read only to be rewritten.
    """
    if keep_runs < 0:
        raise ValueError(
            f"the number of runs to keep cannot be negative; got {keep_runs}"
        )
    states = materialize(
        retention_states(table.index(), runs, store.checkpoints(), keep_runs),
        "retention",
    )
    recent_runs, expired_runs = (
        states.filter(F.col("state") == state).select("run_id")
        for state in (RECENT, EXPIRED)
    )
    attempts = lookup_join(
        table.holding(recent_runs), recent_runs, ["run_id"], "left_semi"
    )
    responses = (
        attempts.filter(is_response_candidate())
        .groupBy(*PAGE_KEY)
        .agg(F.min("capture_id").alias("capture_id"))
    )
    with Workspace(table.spark) as workspace:
        keys_to_delete = attempts.select(*CAPTURE_KEY).join(
            responses, CAPTURE_KEY, "left_anti"
        )
        table.remove(expired_runs, workspace.keep(keys_to_delete, "needless"))
    return states
