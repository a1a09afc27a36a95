"""Date coverage of each feed, derived from its full cutoff history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftalk.collection.runs import cutoff_entries
from shelftalk.operators.joins import as_of_join
from shelftalk.records import select_with_derived
from shelftalk.sources.dataset import Dataset


def compute_coverage_spans(runs: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return each feed's maximal date ranges (``first_day`` to ``last_day``) with a constant ``times_collected``.

    A committed run covers ``(cutoff_before, run_date]``. If it set the cutoff to the day before its run date, as a
    lossless run does, it covers up to that cutoff instead. Days before the first or after the last covered day are omitted.
    """
    start = F.col("cutoff_before")
    run_date = F.col("run_date")
    delta = F.col("step")
    end = F.when(F.datediff(run_date, "cutoff") == 1, F.col("cutoff")).otherwise(
        run_date
    )
    intervals = (
        cutoff_entries(checkpoints)
        .join(runs.select("run_id", "run_date"), "run_id")
        .filter(start < end)
    )
    boundaries = (
        F.struct(day.alias("day"), F.lit(sign).alias("step"))
        for day, sign in ((start, 1), (end, -1))
    )
    daily_deltas = (
        intervals.select("feed_id", F.inline(F.array(*boundaries)))
        .groupBy("feed_id", "day")
        .agg(F.sum(delta).alias("step"))
    )
    day_window = Window.partitionBy("feed_id").orderBy("day")
    spans = daily_deltas.filter(delta != 0).select(
        "feed_id",
        F.date_add("day", 1).alias("first_day"),
        F.lead("day").over(day_window).alias("last_day"),
        F.sum(delta).over(day_window).alias("times_collected"),
    )
    return spans.dropna(subset="last_day")


def cutoff_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many times each feed's date ranges were collected, with their stored review counts.

    A span with no runs is a gap caused by advancing the cutoff; rewinding to the day before the span would backfill
    it. In a span with multiple runs, ``stored_rows`` minus ``distinct_reviews`` shows the duplicates a rewind caused.
    """
    dataset = Dataset(spark, data_dir)
    spans = compute_coverage_spans(dataset.runs, dataset.store.checkpoints())
    count_cols = ["stored_rows", "distinct_reviews"]
    reviews = select_with_derived(
        dataset.store.reviews_with_feed(), "feed_id", "review_date", "review_id"
    )
    daily_counts = reviews.groupBy("feed_id", "review_date").agg(
        F.count("*"), F.count_distinct("review_id")
    )
    span_lower_bounds = spans.withColumn("day", F.date_sub("first_day", 1))
    span_totals = (
        as_of_join(
            daily_counts.toDF("feed_id", "day", *count_cols),
            span_lower_bounds,
            "span",
            ["feed_id"],
            ["day"],
        )
        .filter(F.col("day") <= F.col("span.last_day"))
        .groupBy("feed_id", "span.first_day")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return spans.join(span_totals, ["feed_id", "first_day"], "left").fillna(
        0, count_cols
    )
