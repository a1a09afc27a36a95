"""Maintenance jobs for the review store and captures. Jobs write new tables and leave their input unchanged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.collection.crawl import Crawl
from shelftalk.collection.ingest import ingest
from shelftalk.collection.responses import body_chars, is_response_candidate
from shelftalk.collection.retention import (
    EXPIRED,
    RECENT,
    retention_states,
    apply_capture_retention,
)
from shelftalk.collection.runs import ABANDONED, run_states
from shelftalk.operators.bitmaps import (
    ROW_ID,
    filter_by_row_ids,
    with_row_ids,
    split_by_bloom_filter,
)
from shelftalk.operators.groups import last_per_key
from shelftalk.operators.joins import lookup_join
from shelftalk.records import distinct_reviews, select_with_derived
from shelftalk.schemas import LINEAGE_KEY, PAGE_KEY, REVIEW_COLUMNS
from shelftalk.sources.captures import CaptureTable
from shelftalk.sources.dataset import Dataset, open_with_writable_store
from shelftalk.sources.keyed_table import KeyedTable
from shelftalk.sources.store import ROWS_PER_FILE, ReviewStore, read_committed_reviews
from shelftalk.sources.tables import publish
from shelftalk.workspace import Workspace, materialize, generate_output_path

# Columns that can change after a review is posted.
_MUTABLE_COLUMNS = ["votes_like", "votes_dislike", "rating"]


def store_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the store, writing the latest version of each review with its copy count and feed count."""
    store = ReviewStore(spark, data_dir)
    reviews = select_with_derived(store.reviews(), "review_id", *REVIEW_COLUMNS)
    latest_reviews = last_per_key(
        reviews, ["review_id"], LINEAGE_KEY, F.count("*").alias("copies")
    )
    # Count feeds separately: a distinct count in the same aggregation would shuffle the review text twice.
    review_feeds = select_with_derived(
        store.reviews_with_feed(), "review_id", "feed_id"
    )
    feed_counts = review_feeds.groupBy("review_id").agg(
        F.count_distinct("feed_id").alias("feed_count")
    )
    return publish(
        latest_reviews.join(feed_counts.hint("merge"), "review_id").drop("review_id"),
        "distinct-reviews",
        output_dir,
    )


def _select_full_reviews(
    reviews_with_ids: DataFrame, row_ids: DataFrame, action: str
) -> DataFrame:
    return select_with_derived(
        filter_by_row_ids(reviews_with_ids, row_ids), "review_id", *REVIEW_COLUMNS
    ).withColumn("action", F.lit(action))


def upsert_reviews(table: KeyedTable, incoming: DataFrame) -> None:
    """Upsert into a table keyed by ``review_id``: insert new reviews and update the votes and rating of existing ones.

    Only changed rows are written, each tagged with its ``action``. Change detection uses only IDs, votes and ratings, so
    review text is shuffled only for existing reviews that may need an update.
    """
    mutable_values = F.struct(*_MUTABLE_COLUMNS)
    existing = table.read()
    is_new = F.isnull("known_votes")
    with Workspace(incoming.sparkSession) as workspace:
        incoming_with_ids = with_row_ids(incoming.select(*REVIEW_COLUMNS), workspace)
        new_or_changed = (
            distinct_reviews(incoming_with_ids, ROW_ID, *_MUTABLE_COLUMNS)
            .join(
                existing.select("review_id", mutable_values.alias("known_votes")),
                "review_id",
                "left",
            )
            .filter(is_new | (mutable_values != F.col("known_votes")))
            .select(
                ROW_ID,
                F.when(~is_new, F.struct("review_id", *_MUTABLE_COLUMNS)).alias(
                    "update"
                ),
            )
        )
        changes = workspace.keep(new_or_changed, "changes")
        updates = changes.filter(F.isnotnull("update")).select("update.*")
        candidates, _ = split_by_bloom_filter(
            existing.drop(*_MUTABLE_COLUMNS), updates, ["review_id"]
        )
        # Force a sort-merge join: the planner sizes the candidates from highly compressed files and might broadcast them.
        updated = candidates.join(updates.hint("merge"), "review_id").select(
            "review_id", *REVIEW_COLUMNS
        )
        inserted = _select_full_reviews(
            incoming_with_ids, changes.filter(F.isnull("update")), "inserted"
        )
        table.upsert(
            inserted.unionByName(updated.withColumn("action", F.lit("updated")))
        )


def review_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated review table, upsert all reviews crawled by the pending runs, and return the table."""
    dataset = Dataset(spark, data_dir)
    with Workspace(spark) as workspace:
        reviews_with_ids = with_row_ids(dataset.store.reviews(), workspace)
        deduplicated = _select_full_reviews(
            reviews_with_ids, distinct_reviews(reviews_with_ids, ROW_ID), "unchanged"
        )
        table = KeyedTable(
            spark,
            output_dir or generate_output_path(spark, "reviews"),
            deduplicated.schema,
            ["review_id"],
        )
        table.replace(deduplicated)
        upsert_reviews(table, Crawl(dataset, workspace=workspace).reviews())
    return table.read().drop("review_id")


def store_vacuum(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the store without rows from abandoned runs, and report row counts per run before and after.

    Rows superseded by a later attempt are also dropped. Ingestion can resume from the copy.
    """
    dataset = Dataset(spark, data_dir)
    checkpoints = dataset.store.checkpoints()
    states = materialize(
        run_states(dataset.runs, checkpoints).select("run_id", "state"), "run-states"
    )
    abandoned_runs = states.filter(F.col("state") == ABANDONED)
    vacuumed_store = ReviewStore(
        spark, output_dir or generate_output_path(spark, "store")
    )
    vacuumed_store.load(
        checkpoints,
        lookup_join(dataset.store.live_rows(), abandoned_runs, ["run_id"], "left_anti"),
    )

    def count_rows_per_run(store: ReviewStore, count_col: str) -> DataFrame:
        return (
            store.written_rows()
            .groupBy("run_id", "source")
            .agg(F.count("*").alias(count_col))
        )

    return (
        count_rows_per_run(dataset.store, "rows_before")
        .join(
            count_rows_per_run(vacuumed_store, "rows_after"),
            ["run_id", "source"],
            "left",
        )
        .join(states, "run_id", "left")
        .select(
            "run_id",
            "source",
            "state",
            "rows_before",
            F.zeroifnull("rows_after").alias("rows_after"),
        )
    )


def capture_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_runs: int = 1,
) -> DataFrame:
    """Ingest from a working copy of the captures, apply retention to it, and report sizes per run before and after."""
    output_path = output_dir or generate_output_path(spark, "retention")
    dataset = open_with_writable_store(
        spark, data_dir, f"{output_path}/store", inherit_reviews=True
    )
    table = CaptureTable(spark, f"{output_path}/captures")
    if not table.exists():
        table.add(dataset.captures)

    def compute_capture_sizes(suffix: str) -> DataFrame:
        aggregates = F.count("*").alias(f"attempts_{suffix}"), F.sum(
            body_chars()
        ).alias(f"chars_{suffix}")
        return table.read().groupBy("run_id").agg(*aggregates)

    sizes_before = materialize(compute_capture_sizes("before"), "capture-sizes")
    ingest(dataset.using(captures=table))
    states = apply_capture_retention(table, dataset.runs, dataset.store, keep_runs)
    report = (
        states.join(sizes_before, "run_id")
        .join(compute_capture_sizes("after"), "run_id", "left")
        .fillna(0)
    )
    return report.select(
        "run_id",
        "state",
        "attempts_before",
        "attempts_after",
        "chars_before",
        "chars_after",
    )


def retention_plan(spark: SparkSession, data_dir: str, keep_runs: int = 1) -> DataFrame:
    """Dry-run capture retention, reporting current and retained sizes per site and retention state."""
    dataset = Dataset(spark, data_dir)
    capture_sizes = dataset.captures.select(
        *PAGE_KEY,
        "capture_id",
        "source",
        body_chars().alias("chars"),
        is_response_candidate().alias("ok"),
    )
    response_chars = F.min_by("chars", F.when(F.col("ok"), F.col("capture_id"))).alias(
        "response_chars"
    )
    page_sizes = capture_sizes.distinct().groupBy(*PAGE_KEY, "source")
    page_sizes = page_sizes.agg(
        F.count("*").alias("attempts"), F.sum("chars").alias("chars"), response_chars
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("attempts", "chars", "response_chars")
    )
    response_count = F.count("response_chars").alias("responses")
    run_sizes = materialize(
        page_sizes.groupBy("run_id", "source").agg(*sum_exprs, response_count),
        "capture-sizes",
    )

    def sum_retained(total_col: str, recent_col: str) -> Column:
        state = F.col("state")
        return F.zeroifnull(
            F.sum(
                F.when(state == RECENT, F.col(recent_col)).when(
                    state != EXPIRED, F.col(total_col)
                )
            )
        )

    return (
        run_sizes.join(
            retention_states(
                run_sizes, dataset.runs, dataset.store.checkpoints(), keep_runs
            ),
            "run_id",
        )
        .groupBy("source", "state")
        .agg(
            F.count("*").alias("runs"),
            F.sum("attempts").alias("attempts"),
            sum_retained("attempts", "responses").alias("attempts_kept"),
            F.sum("chars").alias("chars"),
            sum_retained("chars", "response_chars").alias("chars_kept"),
        )
    )


def compact(
    reviews: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact reviews into a table partitioned by ``source`` and ``review_month``, verify its row count, and return it.

    The rebalance hint writes a small partition from one task and splits a large one across many.
    """
    partition_cols = ["source", "review_month"]
    df = select_with_derived(reviews, *REVIEW_COLUMNS, "review_month").fillna(
        "undated", "review_month"
    )
    writer = df.hint("rebalance", *partition_cols).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy(*partition_cols).parquet(folder)
    compacted = reviews.sparkSession.read.schema(df.schema).parquet(folder)
    expected_count = reviews.count()
    actual_count = compacted.count()
    if actual_count != expected_count:
        raise RuntimeError(
            f"{folder} holds {actual_count} rows, but {expected_count} were to be compacted"
        )
    return compacted


def store_compact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the store, partitioned by site and review month, and return statistics for each partition."""
    compacted = compact(
        read_committed_reviews(spark, data_dir),
        output_dir or generate_output_path(spark, "compact"),
        rows_per_file,
    )
    return (
        compacted.groupBy(
            "source",
            "review_month",
            "run_id",
            F.col("_metadata.file_name").alias("file_name"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.zeroifnull(F.length("comment"))).alias("chars"),
        )
        .groupBy("source", "review_month")
        .agg(
            F.sum("rows").alias("review_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.sum("chars").alias("comment_chars"),
            F.count_distinct("file_name").alias("file_count"),
        )
    )
