"""Reprocess committed runs to repair the store after a parser fix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk.collection.crawl import Crawl
from shelftalk.collection.policy import STANDARD, CollectionPolicy
from shelftalk.collection.runs import COMMITTED, run_states
from shelftalk.sources.dataset import Dataset
from shelftalk.workspace import Workspace


def replay_runs(
    data: Dataset, runs: DataFrame, policy: CollectionPolicy = STANDARD
) -> int:
    """Reparse the captures of the given committed runs, replace their stored rows, and return the attempt number.

    Each run starts from the cutoff derived from its feed's history. A run that would fail, e.g. because its captures
    were deleted, keeps its rows. The new checkpoints preserve the old cutoffs and swap each run's rows atomically.
    """
    store, attempt = data.store, data.store.begin()
    committed_runs = run_states(data.runs, store.checkpoints()).filter(
        F.col("state") == COMMITTED
    )
    cutoffs = committed_runs.join(runs, "run_id", "left_semi").select(
        "run_id", "cutoff"
    )
    with Workspace(data.spark) as workspace:
        crawl = Crawl(data, workspace=workspace, runs=data.runs.join(cutoffs, "run_id"))
        successful_runs = crawl.runs.join(
            crawl.outcomes(policy).filter("succeeds"), "run_id", "left_semi"
        )
        store.append(attempt, crawl.reviews_after(successful_runs, policy))
        store.recommit(attempt, successful_runs)
    return attempt
