"""Seller ratings, and product ratings adjusted for seller effects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.functions.branches import case_when
from shelftalk.functions.cells import has_value
from shelftalk.operators.joins import lookup_join
from shelftalk.records import (
    LOW_STARS,
    STAR_VALUES,
    distinct_reviews,
    filter_with_product,
)
from shelftalk.schemas import PRODUCT_KEY
from shelftalk.sources.store import read_committed_reviews
from shelftalk.workspace import Workspace


def _get_reviews_with_seller(reviews: DataFrame) -> DataFrame:
    """Return deduplicated reviews whose latest version has a seller. Earlier versions may have a different one."""
    return distinct_reviews(reviews, *PRODUCT_KEY, "seller", "stars").filter(
        has_value(F.col("seller"))
    )


def _stars_at_rank(rank: Column) -> Column:
    """Return the star value at the 1-based ``rank`` among a seller's ratings in ascending order."""
    return case_when((rank <= F.col(f"up_to_{value}"), value) for value in STAR_VALUES)


def score_sellers(reviews: DataFrame) -> DataFrame:
    """Compute seller metrics across all sites. The exact median uses five cumulative counts to avoid a sort."""
    aggregates = {
        "review_count": F.count("*"),
        "star_sum": F.sum("stars"),
        **{
            f"up_to_{value}": F.count_if(F.col("stars") <= value)
            for value in STAR_VALUES
        },
    }
    seller_totals = (
        _get_reviews_with_seller(reviews)
        .groupBy("seller", *PRODUCT_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .groupBy("seller")
        .agg(
            F.count_distinct("source").alias("site_count"),
            F.count("product_key").alias("product_count"),
            *(F.sum(name).alias(name) for name in aggregates),
        )
    )
    rated_count = F.col(f"up_to_{max(STAR_VALUES)}")
    median = (
        _stars_at_rank(F.ceil(rated_count / 2))
        + _stars_at_rank(F.floor(rated_count / 2) + 1)
    ) / 2
    return seller_totals.select(
        "seller",
        "review_count",
        "site_count",
        "product_count",
        rated_count.alias("rated_count"),
        F.try_divide("star_sum", rated_count).alias("mean_stars"),
        median.alias("median_stars"),
        F.try_divide(f"up_to_{max(LOW_STARS)}", rated_count).alias("low_share"),
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's review, site and product counts, mean and median rating, and share of negative reviews."""
    return score_sellers(read_committed_reviews(spark, data_dir))


def adjust_for_sellers(
    reviews: DataFrame, iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Compute product ratings adjusted for seller effects, using alternating least squares.

    Ratings are modelled as global mean + product effect + seller effect. Seller effects start at zero, and each
    iteration fits the product effects and then the seller effects. Both are regularized towards zero with the
    weight of ``shrinkage`` neutral reviews. Iterations read pre-aggregated (product, seller) rows, not the reviews.
    """
    workspace = Workspace(reviews.sparkSession)
    product_seller_totals = workspace.keep(
        _get_reviews_with_seller(filter_with_product(reviews))
        .dropna(subset="stars")
        .groupBy(*PRODUCT_KEY, "seller")
        .agg(F.count("*").alias("ratings"), F.sum("stars").alias("star_sum")),
        "sales",
    )
    rated_count = F.sum("ratings")
    mean_stars = F.sum("star_sum") / rated_count
    global_mean = F.lit(product_seller_totals.agg(mean_stars).first()[0]).cast("double")
    # Fits one factor (product or seller) while holding the other fixed in the "effect" column.
    fitted_effect = F.sum(
        F.col("star_sum") - F.col("ratings") * (global_mean + F.col("effect"))
    ) / (rated_count + shrinkage)

    with_seller_effects = product_seller_totals.withColumn("effect", F.lit(0.0))
    for _ in range(iterations - 1):
        product_effects = with_seller_effects.groupBy(*PRODUCT_KEY).agg(
            fitted_effect.alias("effect")
        )
        seller_effects = (
            lookup_join(product_seller_totals, product_effects, PRODUCT_KEY)
            .groupBy("seller")
            .agg(fitted_effect.alias("effect"))
        )
        with_seller_effects = lookup_join(
            product_seller_totals,
            workspace.keep(seller_effects, "seller-effects"),
            ["seller"],
        )
    return with_seller_effects.groupBy(*PRODUCT_KEY).agg(
        rated_count.alias("rated_count"),
        F.count("*").alias("seller_count"),
        mean_stars.alias("mean_stars"),
        (global_mean + fitted_effect).alias("adjusted_stars"),
    )


def seller_adjusted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product ratings adjusted for seller effects."""
    return adjust_for_sellers(read_committed_reviews(spark, data_dir))
