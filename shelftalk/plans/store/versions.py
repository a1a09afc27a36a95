"""Version history and change data feed of the store."""

from pyspark.sql import DataFrame, SparkSession

from shelftalk.collection.ingest import ingest
from shelftalk.collection.replay import replay_runs
from shelftalk.sources.changes import get_changes_since, get_version_history
from shelftalk.sources.dataset import open_with_writable_store
from shelftalk.sources.sheets import backfill_sheets


def store_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Replay committed runs, ingest pending runs, and return the changes a replica of the store must apply.

    Each row is an insert, update or delete keyed by lineage; see :func:`get_changes_since`.
    """
    dataset = open_with_writable_store(spark, data_dir, store_dir, inherit_reviews=True)
    start_version = dataset.store.version()
    replay_runs(dataset, dataset.runs)
    ingest(dataset)
    return get_changes_since(dataset.store, start_version)


def store_versions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill the legacy spreadsheets, ingest pending runs, and return the store's version history.

    The history shows which commits added or removed rows, which helps pick a version to roll back to.
    """
    dataset = open_with_writable_store(spark, data_dir, store_dir, inherit_reviews=True)
    backfill_sheets(dataset.sheet_rows, dataset.store)
    ingest(dataset)
    return get_version_history(dataset.store)
