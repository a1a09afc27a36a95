"""Change data feed and version history of a review store.

A downstream consumer, such as a search index or a warehouse table, tracks the last version it synced and requests the
changes since then. The checkpoints identify the affected attempts, so reviews from other attempts are never read.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftalk.operators.joins import lookup_join
from shelftalk.schemas import LINEAGE_KEY, RECORD_COLUMNS
from shelftalk.sources.store import ReviewStore

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
_CONTENT_COLUMNS = ["source", *RECORD_COLUMNS]


def get_changes_since(store: ReviewStore, version: int) -> DataFrame:
    """Return the net row changes between ``version`` and the current version, at most one per lineage key.

    ``change`` is *insert* or *update*, with the new row, or *delete*, with the old row. For updates, ``changed_cells``
    lists the changed columns, comma-separated in record order, using null-safe comparison. Rows that a replay rewrote
    unchanged, or that were inserted and then deleted in between, are omitted. To end at an earlier version, pass
    ``store.at(end_version)``. Rows are compared only for replayed runs.
    """
    current = store.at(store.version())
    baseline = current.at(version)
    new_attempts = current.attempts()[version:]
    new_checkpoints = (
        current.marks(*new_attempts) if new_attempts else current.marks().limit(0)
    )
    replaced_checkpoints = baseline.marks().join(new_checkpoints, "run_id", "left_semi")
    old_df, new_df = (
        current.rows_marked(checkpoints).select(
            *LINEAGE_KEY, F.struct(*_CONTENT_COLUMNS).alias(name)
        )
        for checkpoints, name in (
            (replaced_checkpoints, "old"),
            (new_checkpoints, "new"),
        )
    )
    change_type = (
        F.when(F.isnull("old"), INSERT).when(F.isnull("new"), DELETE).otherwise(UPDATE)
    )
    changed_columns = (
        F.when(~F.col("old")[name].eqNullSafe(F.col("new")[name]), name)
        for name in _CONTENT_COLUMNS
    )
    return (
        old_df.join(new_df, LINEAGE_KEY, "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            change_type.alias("change"),
            F.when(change_type == UPDATE, F.concat_ws(",", *changed_columns)).alias(
                "changed_cells"
            ),
            *LINEAGE_KEY,
            *(F.coalesce("new", "old")[name].alias(name) for name in _CONTENT_COLUMNS),
        )
    )


def get_version_history(store: ReviewStore) -> DataFrame:
    """Return one row per ``version``, starting at 1, from the checkpoints and the ledger without reading any reviews.

    Each row reports ``runs_added``, ``runs_replaced``, ``rows_added`` (for both kinds of run), ``rows_removed`` (the
    previous rows of replaced runs), ``cutoffs_set`` (manual overrides), and the running total ``stored_rows``. Data
    inherited from another store is attributed to version 1. Plain tables have no versions.
    """
    store = store.at(store.version())
    columns = {"version": range(1, store.version() + 1), "attempt": store.attempts()}
    versions = store.spark.createDataFrame(
        pa.table(columns, pa.schema(dict.fromkeys(columns, pa.int64())))
    )

    def with_version(df: DataFrame) -> DataFrame:
        return lookup_join(df, versions, ["attempt"], "left").fillna(1, "version")

    run_stats = (
        with_version(store.run_history())
        .groupBy("run_id", "version")
        .agg(F.max_by("stored_rows", "attempt").alias("after"))
        .withColumn(
            "before",
            F.lag("after").over(Window.partitionBy("run_id").orderBy("version")),
        )
        .groupBy("version")
        .agg(
            F.count_if(F.isnull("before")).alias("runs_added"),
            F.count("before").alias("runs_replaced"),
            F.sum("after").alias("rows_added"),
            F.sum("before").alias("rows_removed"),
        )
    )
    manual_cutoffs = with_version(store.checkpoints().filter(F.isnotnull("revision")))
    cutoff_counts = manual_cutoffs.groupBy("version").agg(
        F.count("*").alias("cutoffs_set")
    )
    history = (
        versions.drop("attempt")
        .join(run_stats, "version", "left")
        .join(cutoff_counts, "version", "left")
        .fillna(0)
    )
    row_delta = F.col("rows_added") - F.col("rows_removed")
    return history.withColumn(
        "stored_rows", F.sum(row_delta).over(Window.orderBy("version"))
    )  # Small window: one row per commit
