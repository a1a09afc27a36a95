"""Views over the store: committed rows, review counts, row numbers and typed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.collection.runs import previous_runs_window, run_states
from shelftalk.functions.cells import MISSING, given
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ordering import with_row_numbers
from shelftalk.records import DERIVED_COLUMNS
from shelftalk.schemas import LINEAGE_KEY, RECORD_COLUMNS
from shelftalk.sources.dataset import Dataset
from shelftalk.sources.store import ReviewStore, read_committed_reviews


def store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews from committed runs, excluding uncommitted rows left by interrupted runs."""
    return read_committed_reviews(spark, data_dir)


def cutoff_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's state and the cutoff from the last checkpoint before it."""
    dataset = Dataset(spark, data_dir)
    return run_states(dataset.runs, dataset.store.checkpoints())


def review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored review count of each feed and of its site, defaulting to 0.

    Reviews imported from spreadsheets count toward their site but not toward any feed.
    """
    dataset = Dataset(spark, data_dir)
    run_counts = dataset.store.run_sizes().withColumnRenamed("stored_rows", "count")
    feed_totals = run_counts.groupBy("feed_id").agg(
        F.sum("count").alias("feed_reviews")
    )
    site_totals = F.broadcast(
        run_counts.groupBy("source").agg(F.sum("count").alias("site_reviews"))
    )  # one row per site
    feed_counts = (
        dataset.feeds.join(feed_totals, "feed_id", "left")
        .join(site_totals, "source", "left")
        .fillna(0)
    )
    return feed_counts.select("feed_id", "source", "feed_reviews", "site_reviews")


def append_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored review's stable row number within its feed and the row count of the feed's earlier runs.

    Reviews imported from spreadsheets have no feed and are excluded here; ``site_row_numbers`` includes them.
    """
    store = ReviewStore(spark, data_dir)
    rows_before = F.zeroifnull(F.sum("stored_rows").over(previous_runs_window())).alias(
        "rows_before"
    )
    run_offsets = (
        store.run_sizes()
        .dropna(subset="feed_id")
        .select("run_id", "feed_id", rows_before)
    )
    numbered_rows = with_row_numbers(
        store.reviews().select(*LINEAGE_KEY),
        "row_in_run",
        keys=LINEAGE_KEY[:1],
        order=LINEAGE_KEY[1:],
    )
    row_no = (F.col("rows_before") + F.col("row_in_run")).alias("row_no")
    return lookup_join(numbered_rows, run_offsets, ["run_id"]).select(
        *LINEAGE_KEY, "feed_id", row_no, "rows_before"
    )


def to_typed_reviews(reviews: DataFrame) -> DataFrame:
    """Parse raw fields into typed columns normalized across sites; ``missing`` lists each review's missing fields."""
    typed_columns = [
        "product_key",
        "review_date",
        "stars",
        "likes",
        "dislikes",
        "age",
        "verified",
        "site_rating",
    ]
    return reviews.select(
        *LINEAGE_KEY,
        "source",
        *(DERIVED_COLUMNS[name]().alias(name) for name in typed_columns),
        *(
            given(F.col(name)).alias(name)
            for name in ("seller", "color", "buyer_location")
        ),
        F.array_compact(
            F.array(*(F.when(F.col(name) == MISSING, name) for name in RECORD_COLUMNS))
        ).alias("missing"),
    )


def typed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reviews with their string fields parsed into dates, numbers and booleans."""
    return to_typed_reviews(read_committed_reviews(spark, data_dir))
