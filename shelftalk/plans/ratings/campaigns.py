"""Detect signs of paid reviews: single-day bursts, and identical comments posted under many names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftalk.functions.cells import has_value
from shelftalk.functions.text import digest, fold_case, concat_text, words
from shelftalk.records import distinct_reviews, filter_with_comment, filter_with_product
from shelftalk.schemas import PRODUCT_KEY
from shelftalk.sources.store import read_committed_reviews


def detect_review_bursts(reviews: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Find days on which a product received at least ``min_reviews``, and more than in the previous seven days combined.

    Many five-star reviews, few verified purchases and few distinct comments suggest a paid campaign.
    """
    comment = F.col("comment")
    hashed_reviews = filter_with_product(reviews).withColumn(
        "wording", F.when(has_value(comment), digest(fold_case(comment)))
    )
    daily_stats = (
        distinct_reviews(
            hashed_reviews, *PRODUCT_KEY, "review_date", "stars", "verified", "wording"
        )
        .dropna(subset="review_date")
        .groupBy(*PRODUCT_KEY, "review_date")
        .agg(
            F.count("*").alias("review_count"),
            F.count_if(F.col("stars") == 5).alias("five_star"),
            F.count_if("verified").alias("verified_count"),
            F.count_distinct("wording").alias("comment_variants"),
        )
    )
    # Each window partition has one row per day, regardless of how many reviews the product has.
    prior_week_window = (
        Window.partitionBy(*PRODUCT_KEY)
        .orderBy(F.unix_date("review_date"))
        .rangeBetween(-7, -1)
    )
    review_count = F.col("review_count")
    return (
        daily_stats.withColumn(
            "week_before", F.zeroifnull(F.sum(review_count).over(prior_week_window))
        )
        .filter((review_count >= min_reviews) & (review_count > F.col("week_before")))
        .select(
            *PRODUCT_KEY,
            "review_date",
            review_count,
            "week_before",
            "five_star",
            "verified_count",
            "comment_variants"
        )
    )


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which a product's review count spiked, with indicators of a paid campaign."""
    return detect_review_bursts(read_committed_reviews(spark, data_dir))


def find_duplicate_comments(
    reviews: DataFrame, min_buyers: int = 3, min_words: int = 5
) -> DataFrame:
    """Find identical comments posted under at least ``min_buyers`` distinct names, across all sites and products.

    Matching ignores case and punctuation. Short comments are excluded because they often match by chance.
    """
    source = F.col("source")
    return (
        distinct_reviews(
            filter_with_comment(reviews),
            *PRODUCT_KEY,
            "buyer_name",
            "comment",
            "review_date",
            "stars",
            "verified"
        )
        .withColumn("words", words(F.col("comment")))
        .groupBy(F.array_join("words", " ").alias("wording"))
        .agg(
            F.max(F.size("words")).alias("word_count"),
            F.count("*").alias("review_count"),
            F.count_distinct(
                F.concat_ws(":", source, F.coalesce("buyer_name", F.lit("")))
            ).alias("buyer_count"),
            F.count_distinct(concat_text(source, ":", F.col("product_key"))).alias(
                "product_count"
            ),
            F.count_if("verified").alias("verified_count"),
            F.avg("stars").alias("mean_stars"),
            F.min("review_date").alias("first_date"),
            F.max("review_date").alias("last_date"),
        )
        .filter(
            (F.col("buyer_count") >= min_buyers) & (F.col("word_count") >= min_words)
        )
        .drop("word_count")
    )


def copied_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report identical comments posted by several buyers, with their counts, mean stars and date range."""
    return find_duplicate_comments(read_committed_reviews(spark, data_dir))
