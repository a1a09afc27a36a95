"""Benchmark brands against their competitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.functions.text import words
from shelftalk.operators.joins import lookup_join
from shelftalk.records import (
    distinct_reviews,
    filter_with_product,
    get_latest_product_titles,
)
from shelftalk.schemas import PRODUCT_KEY
from shelftalk.sources.store import ReviewStore
from shelftalk.workspace import materialize


def compare_brands(reviews: DataFrame) -> DataFrame:
    """Compare each brand's ratings on each site with those of all other brands in the same feeds.

    ``reviews`` must include ``feed_id``. A product's brand is the first word of its latest title. A review without
    a feed, such as an imported one, counts toward its own brand but is excluded from competitor totals.
    """
    brands = get_latest_product_titles(reviews).select(
        *PRODUCT_KEY, F.get(words(F.col("title")), 0).alias("brand")
    )
    rated_reviews = distinct_reviews(
        filter_with_product(reviews), *PRODUCT_KEY, "feed_id", "stars"
    ).dropna(subset="stars")
    product_totals = rated_reviews.groupBy(*PRODUCT_KEY, "feed_id").agg(
        F.count("*").alias("ratings"), F.sum("stars").alias("stars")
    )
    product_totals = materialize(
        lookup_join(product_totals, brands.dropna(), PRODUCT_KEY), "listed-products"
    )

    brand_key = ["source", "brand"]
    brand_totals = product_totals.groupBy(*brand_key).agg(
        F.sum("ratings").alias("rated_count"),
        F.count_distinct("product_key").alias("product_count"),
        F.sum("stars").alias("own_stars"),
    )
    total_aggs = F.sum("ratings").alias("ratings"), F.sum("stars").alias("stars")
    brand_feed_totals = (
        product_totals.filter(F.isnotnull("feed_id"))
        .groupBy(*brand_key, "feed_id")
        .agg(*total_aggs)
    )
    feed_totals = (
        brand_feed_totals.groupBy("feed_id")
        .agg(*total_aggs)
        .toDF("feed_id", "all_ratings", "all_stars")
    )
    competitor_aggs = (
        F.sum(F.col(f"all_{name}") - F.col(name)).alias(f"rival_{name}")
        for name in ("ratings", "stars")
    )
    competitor_totals = (
        lookup_join(brand_feed_totals, feed_totals, ["feed_id"])
        .groupBy(*brand_key)
        .agg(F.count("*").alias("feed_count"), *competitor_aggs)
    )
    comparison = brand_totals.join(competitor_totals, brand_key, "left").fillna(0)
    return comparison.select(
        *brand_key,
        "rated_count",
        "product_count",
        "feed_count",
        (F.col("own_stars") / F.col("rated_count")).alias("mean_stars"),
        F.col("rival_ratings").alias("rival_count"),
        F.try_divide("rival_stars", "rival_ratings").alias("rival_mean"),
        (F.col("rated_count") / (F.col("rated_count") + F.col("rival_ratings"))).alias(
            "review_share"
        ),
    )


def brand_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's rating on each marketplace against competing brands in the same listings."""
    return compare_brands(ReviewStore(spark, data_dir).reviews_with_feed())
