"""Word and phrase frequency analysis of negative reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.functions.text import bigrams, words
from shelftalk.operators.groups import top_per_key
from shelftalk.records import (
    HIGH_STARS,
    LOW_STARS,
    distinct_reviews,
    filter_with_comment,
)
from shelftalk.sources.store import read_committed_reviews
from shelftalk.workspace import materialize


def _count_comments_by_term(
    comments: DataFrame,
    terms: Column,
    term_col: str,
    keys: list[str],
    *aggregates: Column
) -> DataFrame:
    """Count the comments containing each term. A null term is added to every comment to get totals in the same pass."""
    term = F.explode(
        F.array_append(F.array_distinct(terms), F.lit(None).cast("string"))
    )
    return materialize(
        comments.withColumn(term_col, term).groupBy(*keys, term_col).agg(*aggregates),
        "tallies",
    )


def find_complaint_words(
    reviews: DataFrame, limit: int = 50, min_low_count: int = 3
) -> DataFrame:
    """Return each site's most over-represented words in negative reviews relative to positive ones.

    Counts are document frequencies. Add-one smoothing keeps ``lift`` finite for words that no positive review uses.
    """
    comments = distinct_reviews(
        filter_with_comment(reviews), "source", "stars", "comment"
    )
    is_low = F.col("stars").isin(*LOW_STARS)
    is_high = F.col("stars").isin(*HIGH_STARS)
    term_counts = _count_comments_by_term(
        comments.filter(is_low | is_high),
        words(F.col("comment")),
        "word",
        ["source"],
        F.count_if(is_low).alias("low_count"),
        F.count_if(is_high).alias("high_count"),
    )
    candidates = term_counts.filter(
        F.isnotnull("word") & (F.col("low_count") >= min_low_count)
    )
    candidates = candidates.withColumn(
        "ratio", (F.col("low_count") + 1) / (F.col("high_count") + 1)
    )
    site_totals = (
        term_counts.filter(F.isnull("word"))
        .drop("word")
        .toDF("source", "lows", "highs")
    )
    lift = F.col("ratio") * (F.col("highs") + 2) / (F.col("lows") + 2)
    return (
        top_per_key(candidates, ["source"], [F.desc("ratio"), "word"], limit)
        .join(F.broadcast(site_totals), "source")  # Safe to broadcast: one row per site
        .select(
            "source", "place", "word", "low_count", "high_count", lift.alias("lift")
        )
    )


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 words per site that best distinguish negative reviews from positive ones."""
    return find_complaint_words(read_committed_reviews(spark, data_dir))


def find_frequent_phrases(
    reviews: DataFrame, inverse_min_support: int = 200
) -> DataFrame:
    """Return the bigrams that appear in at least ``1 / inverse_min_support`` of the negative reviews.

    Counts are partially aggregated before the shuffle. This is cheap compared with deduplicating the
    reviews, so no sketch is used and ``support_estimate`` is exact.
    """
    negative_reviews = distinct_reviews(
        filter_with_comment(reviews), "stars", "comment"
    ).filter(F.col("stars").isin(*LOW_STARS))
    tokenized = negative_reviews.select(words(F.col("comment")).alias("words"))
    support = F.count("*").alias("support_estimate")
    phrase_counts = _count_comments_by_term(
        tokenized, bigrams(F.col("words")), "phrase", [], support
    )
    return (
        phrase_counts.filter(F.isnotnull("phrase"))
        .withColumn(
            "low_reviews",
            phrase_counts.filter(F.isnull("phrase")).drop("phrase").scalar(),
        )
        .filter(F.col("support_estimate") * inverse_min_support >= F.col("low_reviews"))
    )


def approx_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams in negative reviews across all sites."""
    return find_frequent_phrases(read_committed_reviews(spark, data_dir))
