"""Product rating aggregates, rankings and trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftalk.collection.ingest import ingest
from shelftalk.functions.cells import given
from shelftalk.functions.text import fold_case
from shelftalk.operators.groups import first_per_key, last_per_key
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ordering import with_prefix_sum
from shelftalk.records import (
    STAR_VALUES,
    distinct_reviews,
    filter_with_product,
    latest_title,
    select_with_derived,
    star_totals,
    deduplicate_with_titles,
)
from shelftalk.schemas import LINEAGE_KEY, PRODUCT_KEY
from shelftalk.sources.dataset import Dataset, open_with_writable_store
from shelftalk.sources.ratings import RatingTables
from shelftalk.sources.store import read_committed_reviews
from shelftalk.sources.tables import publish
from shelftalk.workspace import materialize, generate_output_path

PRIOR_REVIEWS = 10
SCORE_DECIMALS = 6


def _get_rated_reviews(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    return distinct_reviews(
        filter_with_product(reviews), *PRODUCT_KEY, "stars", *extra_cols
    ).dropna(subset="stars")


def _aggregate_stars(rated_reviews: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute the count, mean and ``star_sum`` of stars, grouped by product and ``extra_keys``."""
    return rated_reviews.groupBy(*PRODUCT_KEY, *extra_keys).agg(
        *star_totals(), F.sum("stars").alias("star_sum")
    )


def rate_products(reviews: DataFrame) -> DataFrame:
    """Return each product's title, star histogram, overall mean rating and verified-purchase mean rating."""
    stars = F.col("stars")
    return (
        deduplicate_with_titles(reviews, "stars", "verified")
        .groupBy(*PRODUCT_KEY)
        .agg(
            latest_title(),
            F.count("*").alias("review_count"),
            F.count(stars).alias("rated_count"),
            *(
                F.count_if(stars == value).alias(f"stars_{value}")
                for value in STAR_VALUES
            ),
            F.avg(stars).alias("mean_stars"),
            F.avg(F.when(F.col("verified"), stars)).alias("verified_mean"),
        )
    )


def product_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each product's mean rating and star histogram, normalized to one scale across sites."""
    return publish(
        rate_products(read_committed_reviews(spark, data_dir)),
        "product-rating",
        output_dir,
    )


def rating_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rating table, ingest new reviews from all sites, and incrementally update the affected products."""
    output_path = output_dir or generate_output_path(spark, "rating-refresh")
    dataset = open_with_writable_store(
        spark, data_dir, f"{output_path}/store", inherit_reviews=True
    )
    table = RatingTables(spark, output_path)
    counts_before = table.merge(dataset.store.reviews()).select(
        *PRODUCT_KEY, F.col("review_count").alias("count_before")
    )
    updated_products = table.merge(dataset.store.reviews(ingest(dataset))).select(
        *PRODUCT_KEY, F.lit(True).alias("touched")
    )
    return (
        table.read()
        .join(updated_products, PRODUCT_KEY, "left")
        .join(counts_before, PRODUCT_KEY, "left")
        .fillna({"touched": False, "count_before": 0})
        .select(*PRODUCT_KEY, "touched", "count_before", "review_count", "mean_stars")
    )


def rank_products(reviews: DataFrame, prior_reviews: int = PRIOR_REVIEWS) -> DataFrame:
    """Rank each site's products by Bayesian average, with a prior of ``prior_reviews`` ratings at the site mean.

    Ties share a rank. Ranks come from a prefix sum of counts per score, which avoids sorting a site in one task.
    """
    product_totals = materialize(
        _aggregate_stars(_get_rated_reviews(reviews)), "star-totals"
    )
    site_means = product_totals.groupBy("source").agg(
        (F.sum("star_sum") / F.sum("rated_count")).alias("site_mean")
    )
    score = (F.col("star_sum") + prior_reviews * F.col("site_mean")) / (
        F.col("rated_count") + prior_reviews
    )
    scored = (
        product_totals.join(
            F.broadcast(site_means), "source"
        )  # Safe to broadcast: one row per site
        .withColumn("score", score)
        .withColumn("level", F.round("score", SCORE_DECIMALS))
    )
    # Scores range from 1 to 5, so there are at most 4,001 blocks of 1,000 distinct rounded scores each.
    rank_offsets = with_prefix_sum(
        scored.groupBy("source", "level").count(),
        "products_above",
        F.col("count"),
        keys=["source"],
        block=-F.round("level", SCORE_DECIMALS // 2),
        order=[F.desc("level")],
    )
    rank = (F.col("products_above") + 1).alias("place")
    return lookup_join(scored, rank_offsets, ["source", "level"]).select(
        *PRODUCT_KEY, "rated_count", "mean_stars", "score", rank
    )


def product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's products by Bayesian average, so a few positive reviews do not outrank many."""
    return rank_products(read_committed_reviews(spark, data_dir))


def compare_with_site_rating(reviews: DataFrame, runs: DataFrame) -> DataFrame:
    """Check whether each product's latest site-reported rating is within half a star of its collected reviews' mean."""
    site_ratings = select_with_derived(
        filter_with_product(reviews), *PRODUCT_KEY, *LINEAGE_KEY, "site_rating"
    ).dropna(subset="site_rating")
    dated_ratings = lookup_join(
        site_ratings,
        runs.select("run_id", F.col("run_date").alias("seen_on")),
        ["run_id"],
    )
    # Scaling the difference by 2 * count keeps it a decimal, avoiding floating-point error at exactly half a star.
    rated_count = F.col("rated_count")
    scaled_diff = 2 * (F.col("site_rating") * rated_count - F.col("star_sum"))
    verdict = (
        F.when(rated_count == 0, "unrated")
        .when(scaled_diff > rated_count, "site_higher")
        .when(scaled_diff < -rated_count, "site_lower")
        .otherwise("close")
    )
    return (
        last_per_key(dated_ratings, PRODUCT_KEY, ["seen_on", *LINEAGE_KEY])
        .join(_aggregate_stars(_get_rated_reviews(reviews)), PRODUCT_KEY, "left")
        .fillna(0, "rated_count")
        .select(
            *PRODUCT_KEY,
            "site_rating",
            "seen_on",
            rated_count,
            "mean_stars",
            verdict.alias("verdict"),
        )
    )


def rating_vs_site_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's site-reported rating with the mean of its collected reviews."""
    dataset = Dataset(spark, data_dir)
    return compare_with_site_rating(dataset.store.reviews(), dataset.runs)


def compute_monthly_trend(reviews: DataFrame) -> DataFrame:
    """Compute each product's monthly, rolling (three calendar months) and cumulative mean rating."""
    dated_reviews = _get_rated_reviews(reviews, "review_date").dropna(
        subset="review_date"
    )
    monthly_totals = _aggregate_stars(
        dated_reviews, F.trunc("review_date", "month").alias("month_start")
    )
    # Pre-aggregation limits each window partition to one row per month, regardless of review volume.
    month_window = Window.partitionBy(*PRODUCT_KEY).orderBy(
        12 * F.year("month_start") + F.month("month_start")
    )
    frames = {
        "rolling_mean": month_window.rangeBetween(-2, 0),
        "running_mean": month_window.rangeBetween(Window.unboundedPreceding, 0),
    }
    mean_exprs = {
        name: F.sum("star_sum").over(frame) / F.sum("rated_count").over(frame)
        for name, frame in frames.items()
    }
    return monthly_totals.withColumns(mean_exprs).drop("star_sum")


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly rating, with three-month rolling and cumulative means."""
    return compute_monthly_trend(read_committed_reviews(spark, data_dir))


def detect_rating_change_points(
    reviews: DataFrame, min_segment_size: int = 5
) -> DataFrame:
    """Find each product's strongest rating change point with at least ``min_segment_size`` dated ratings on each side.

    The score is the difference in means over its standard error, assuming unit variance. Ties go to the earliest date.
    """
    daily_totals = _aggregate_stars(
        _get_rated_reviews(reviews, "review_date").dropna(subset="review_date"),
        F.col("review_date").alias("shift_date"),
    )
    date_window = Window.partitionBy(*PRODUCT_KEY).orderBy("shift_date")
    preceding_frame = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rated_count = F.sum("rated_count")
    star_sum = F.sum("star_sum")
    count_before = F.col("count_before")
    count_after = F.col("count_after")
    z_score = (F.col("mean_after") - F.col("mean_before")) * F.sqrt(
        count_before.cast("double") * count_after / (count_before + count_after)
    )
    candidate_splits = (
        daily_totals.withColumns(
            {
                "count_before": rated_count.over(preceding_frame),
                "count_after": rated_count.over(full_frame)
                - rated_count.over(preceding_frame),
            }
        )
        .withColumn("mean_before", star_sum.over(preceding_frame) / count_before)
        .withColumn(
            "mean_after",
            (star_sum.over(full_frame) - star_sum.over(preceding_frame)) / count_after,
        )
        .filter((count_before >= min_segment_size) & (count_after >= min_segment_size))
        .select(
            *PRODUCT_KEY,
            "shift_date",
            count_before,
            count_after,
            "mean_before",
            "mean_after",
            z_score.alias("shift_score"),
        )
        .withColumn("faintness", -F.round(F.abs("shift_score"), SCORE_DECIMALS))
    )
    return first_per_key(
        candidate_splits, PRODUCT_KEY, ["faintness", "shift_date"]
    ).drop("faintness")


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's strongest rating change point, to show when a quality problem began or was fixed."""
    return detect_rating_change_points(read_committed_reviews(spark, data_dir))


def rate_colors(reviews: DataFrame) -> DataFrame:
    """Compute each colour variant's mean rating and share of reviews, along with the product's overall mean."""
    color_key = F.trim(fold_case(given(F.col("color")))).alias("color_key")
    color_totals = materialize(
        _aggregate_stars(_get_rated_reviews(reviews, "color"), color_key),
        "color-totals",
    )
    product_totals = color_totals.groupBy(*PRODUCT_KEY).agg(
        F.sum("rated_count").alias("product_count"),
        (F.sum("star_sum") / F.sum("rated_count")).alias("product_mean"),
    )
    review_share = (F.col("rated_count") / F.col("product_count")).alias("review_share")
    return lookup_join(
        color_totals.filter(F.col("color_key") != ""), product_totals, PRODUCT_KEY
    ).select(
        *PRODUCT_KEY,
        "color_key",
        "rated_count",
        "mean_stars",
        "product_mean",
        review_share,
    )


def color_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each colour variant's rating with the product's overall rating."""
    return rate_colors(read_committed_reviews(spark, data_dir))
