"""Top-N queries: the most reviewed products, and the newest and most helpful reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.operators.groups import top_per_key
from shelftalk.records import (
    HIGH_STARS,
    distinct_reviews,
    filter_with_comment,
    filter_with_product,
    latest_title,
    deduplicate_with_titles,
)
from shelftalk.schemas import LINEAGE_KEY, PRODUCT_KEY
from shelftalk.sources.store import read_committed_reviews


def most_reviewed(reviews: DataFrame, limit: int = 24) -> DataFrame:
    """Return each site's top products by review count, like the first page of a listing sorted that way."""
    review_counts = (
        deduplicate_with_titles(reviews)
        .groupBy(*PRODUCT_KEY)
        .agg(latest_title(), F.count("*").alias("review_count"))
    )
    ranked = top_per_key(
        review_counts, ["source"], [F.desc("review_count"), "product_key"], limit
    )
    return ranked.select("source", "place", "product_key", "title", "review_count")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's 24 most reviewed products."""
    return most_reviewed(read_committed_reviews(spark, data_dir))


def get_latest_reviews(reviews: DataFrame, limit: int = 10) -> DataFrame:
    """Return each product's latest dated reviews, breaking ties by crawl order."""
    output_cols = ["review_date", "stars", "buyer_name", "comment"]
    dated_reviews = distinct_reviews(
        filter_with_product(reviews), *PRODUCT_KEY, *output_cols
    ).dropna(subset="review_date")
    return top_per_key(
        dated_reviews, PRODUCT_KEY, [F.desc("review_date"), *LINEAGE_KEY], limit
    ).select(*PRODUCT_KEY, "place", *output_cols)


def newest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's ten newest reviews."""
    return get_latest_reviews(read_committed_reviews(spark, data_dir))


def get_most_helpful_reviews(reviews: DataFrame, limit: int = 3) -> DataFrame:
    """Return each product's top favourable and critical comments by net votes (likes minus dislikes)."""
    output_cols = ["stars", "review_date", "comment"]
    upvoted_reviews = (
        distinct_reviews(
            filter_with_comment(filter_with_product(reviews)),
            *PRODUCT_KEY,
            *output_cols,
            "likes",
            "dislikes"
        )
        .withColumn("net_votes", F.zeroifnull("likes") - F.zeroifnull("dislikes"))
        .filter(F.col("stars").isNotNull() & (F.col("net_votes") > 0))
        .withColumn(
            "side",
            F.when(F.col("stars").isin(*HIGH_STARS), "favourable").otherwise(
                "critical"
            ),
        )
    )
    order_by = [F.desc("net_votes"), F.desc_nulls_last("review_date"), *LINEAGE_KEY]
    return top_per_key(upvoted_reviews, [*PRODUCT_KEY, "side"], order_by, limit).select(
        *PRODUCT_KEY, "side", "place", "net_votes", *output_cols
    )


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top three favourable and top three critical reviews by reader votes."""
    return get_most_helpful_reviews(read_committed_reviews(spark, data_dir))
