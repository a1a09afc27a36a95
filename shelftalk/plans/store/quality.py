"""Data quality reports for the store: completeness, rule violations and feed freshness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.collection.runs import (
    cutoff_entries,
    feed_cutoffs,
    cutoff_or_default,
    pending_runs,
)
from shelftalk.functions.cells import MISSING, NOT_COLLECTED, given, has_value
from shelftalk.operators.joins import lookup_join
from shelftalk.records import MAX_BUYER_AGE, select_with_derived
from shelftalk.schemas import LINEAGE_KEY, RECORD_COLUMNS
from shelftalk.sources.dataset import Dataset


def profile_completeness(reviews: DataFrame) -> DataFrame:
    """Count the null, empty, missing, not-collected and populated values per site and record column."""
    value = F.col("cell")
    return (
        reviews.unpivot("source", RECORD_COLUMNS, "column_name", "cell")
        .groupBy("source", "column_name")
        .agg(
            F.count_if(value.isNull()).alias("null_count"),
            F.count_if(value == "").alias("empty_count"),
            F.count_if(value == MISSING).alias("ne_count"),
            F.count_if(value == NOT_COLLECTED).alias("na_count"),
            F.count_if(has_value(value)).alias("given_count"),
            F.max(F.length(given(value))).alias("max_length"),
        )
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness profile of the stored reviews, per site and record column."""
    return profile_completeness(Dataset(spark, data_dir).store.reviews())


def find_rule_violations(reviews: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per review and violated date, rating, age or product rule, with the invalid value."""
    review_date = F.col("review_date")
    age = F.col("age")
    rules = {
        "undated": ("date", review_date.isNull()),
        "future_date": ("date", review_date > F.col("run_date")),
        "bad_rating": ("rating", has_value(F.col("rating")) & F.col("stars").isNull()),
        "bad_age": (
            "buyer_age",
            has_value(F.col("buyer_age")) & (age.isNull() | (age > MAX_BUYER_AGE)),
        ),
        "no_product": ("product_url", F.col("product_url").isNull()),
    }
    violations = (
        F.when(
            is_violated,
            F.struct(F.lit(rule).alias("rule"), F.col(col_name).alias("cell")),
        )
        for rule, (col_name, is_violated) in rules.items()
    )
    rule_columns = dict.fromkeys(col_name for col_name, _ in rules.values())
    rule_inputs = select_with_derived(
        reviews, *LINEAGE_KEY, "source", *rule_columns, "review_date", "stars", "age"
    )
    return (
        lookup_join(rule_inputs, runs.select("run_id", "run_date"), ["run_id"], "left")
        .select(*LINEAGE_KEY, "source", F.inline(F.array_compact(F.array(*violations))))
        .select(*LINEAGE_KEY, "rule", "source", "cell")
    )


def store_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored reviews against the date, rating, age and product rules and return the violations."""
    dataset = Dataset(spark, data_dir)
    return find_rule_violations(dataset.store.reviews(), dataset.runs)


def cutoff_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manually changed entries in the cutoff history, with the number of days each skips or reopens.

    A run sets the cutoff to its run date or the day before, and reviews count as collected up to that date. Any other
    cutoff was edited or set manually: an earlier one allows duplicates, and a later one skips the reviews in between.
    """
    dataset = Dataset(spark, data_dir)
    run_dates = dataset.runs.select("run_id", "run_date")
    entries = lookup_join(
        cutoff_entries(dataset.store.checkpoints()), run_dates, ["run_id"], "left"
    )
    expected_cutoff = F.coalesce("run_date", "cutoff_before")
    offset_days = F.datediff("cutoff", expected_cutoff)
    return entries.filter(
        (offset_days != 0) & ((offset_days != -1) | (F.col("cause") == "hand"))
    ).select(
        "feed_id",
        "entry_no",
        "cause",
        "run_id",
        expected_cutoff.alias("collected_until"),
        "cutoff",
        F.greatest(offset_days, F.lit(0)).alias("days_skipped"),
        F.greatest(-offset_days, F.lit(0)).alias("days_reopened"),
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's last commit, pending run count and latest review date, ignoring future-dated reviews.

    Staleness is measured against the latest run of any feed, so the report does not depend on wall-clock time.
    """
    dataset = Dataset(spark, data_dir)
    runs = dataset.runs
    checkpoints = dataset.store.checkpoints()
    commit_dates = runs.select(
        F.col("run_id").alias("last_run_id"),
        F.col("run_date").alias("last_commit_date"),
    )
    last_commits = feed_cutoffs(checkpoints).join(commit_dates, "last_run_id", "left")
    pending_counts = (
        pending_runs(runs, checkpoints)
        .groupBy("feed_id")
        .agg(F.count("*").alias("pending_runs"))
    )
    latest_review_dates = (
        lookup_join(
            select_with_derived(
                dataset.store.reviews(), "run_id", "review_date"
            ).distinct(),
            runs,
            ["run_id"],
        )
        .groupBy("feed_id")
        .agg(
            F.max(
                F.when(F.col("review_date") <= F.col("run_date"), F.col("review_date"))
            ).alias("newest_review_date")
        )
    )
    as_of_date = runs.agg(F.max("run_date")).scalar()
    return (
        dataset.feeds.join(last_commits, "feed_id", "left")
        .join(pending_counts, "feed_id", "left")
        .join(latest_review_dates, "feed_id", "left")
        .select(
            "feed_id",
            "source",
            "last_commit_date",
            F.datediff(as_of_date, "last_commit_date").alias("days_stale"),
            cutoff_or_default("cutoff").alias("cutoff"),
            F.zeroifnull("pending_runs").alias("pending_runs"),
            "newest_review_date",
        )
    )
