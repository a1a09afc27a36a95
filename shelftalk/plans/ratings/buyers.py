"""Buyer segments, approximate distinct counts, and review collection lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.functions.cells import given
from shelftalk.functions.text import concat_text
from shelftalk.operators.joins import lookup_join
from shelftalk.records import MAX_BUYER_AGE, distinct_reviews, select_with_derived
from shelftalk.sources.dataset import Dataset
from shelftalk.sources.store import read_committed_reviews

# 2^14 registers give a standard error of about 0.8%, and negligible error at low cardinalities.
_HLL_LG_CONFIG_K = 14
# A percentile's rank error is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 10_000
_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_segment_ratings(reviews: DataFrame) -> DataFrame:
    """Compute mean stars over a cube of age band, city and purchase verification; a null dimension marks a subtotal."""
    decade = F.col("age") - F.col("age") % 10
    segments = {
        "age_band": F.when(
            F.col("age") <= MAX_BUYER_AGE, concat_text(decade, "-", decade + 9)
        ),
        "city": given(F.col("buyer_location")),
        "purchase": F.when(F.col("verified"), "verified").when(
            ~F.col("verified"), "unverified"
        ),
    }
    return (
        distinct_reviews(reviews, "stars", "age", "buyer_location", "verified")
        .dropna(subset="stars")
        .groupBy(
            *(
                F.coalesce(segment, F.lit("unknown")).alias(name)
                for name, segment in segments.items()
            )
        )
        .agg(F.count("*").alias("ratings"), F.sum("stars").alias("star_sum"))
        .cube(*segments)
        .agg(
            F.sum("ratings").alias("rated_count"),
            (F.sum("star_sum") / F.sum("ratings")).alias("mean_stars"),
        )
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ratings by buyer age, city and purchase verification on hb, the only site that provides them."""
    return compute_segment_ratings(
        read_committed_reviews(spark, data_dir).filter(F.col("source") == "hb")
    )


def estimate_distinct_counts(reviews: DataFrame) -> DataFrame:
    """Count dated rows and estimate distinct buyers and products per site and month, with totals under month ``all``.

    The input is scanned once. Each site's total is the union of its monthly HyperLogLog sketches.
    """
    sketch_inputs = {
        "buyer_estimate": given(F.col("buyer_name")),
        "product_estimate": F.col("product_key"),
    }
    month = F.col("review_month")
    return (
        select_with_derived(
            reviews, "source", "review_month", "buyer_name", "product_key"
        )
        .groupBy("source", month)
        .agg(
            F.count("*").alias("review_count"),
            *(
                F.hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .withColumn(
            "review_month",
            F.explode(F.when(month.isNotNull(), F.array(month, F.lit("all")))),
        )
        .groupBy("source", month)
        .agg(
            F.sum("review_count").alias("review_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate distinct buyer and product counts for each site, per month and overall."""
    return estimate_distinct_counts(read_committed_reviews(spark, data_dir))


def estimate_collection_lag(reviews: DataFrame, runs: DataFrame) -> DataFrame:
    """Estimate percentiles of the days between review date and run date, per site and collection year."""
    lag_days = F.datediff("run_date", "review_date")
    return (
        lookup_join(
            select_with_derived(reviews, "run_id", "source", "review_date"),
            runs.select("run_id", "run_date"),
            ["run_id"],
        )
        .groupBy("source", F.year("run_date").alias("run_year"))
        .agg(
            F.count(lag_days).alias("review_count"),
            F.percentile_approx(
                lag_days, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
            ).alias("delays"),
        )
        .filter(F.col("review_count") > 0)
        .withColumns(
            {name: F.col("delays")[index] for index, name in enumerate(_PERCENTILES)}
        )
        .drop("delays")
    )


def approx_collection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the approximate collection lag in days, per site and year. Duplicate reviews are included."""
    dataset = Dataset(spark, data_dir)
    return estimate_collection_lag(dataset.store.reviews(), dataset.runs)
