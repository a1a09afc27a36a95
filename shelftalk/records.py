"""Derived columns and deduplication logic for review records."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.functions.cells import has_value, whole_number
from shelftalk.functions.text import digest
from shelftalk.operators.groups import last_per_key
from shelftalk.schemas import LINEAGE_KEY, PRODUCT_KEY
from shelftalk.sites import per_site

MAX_BUYER_AGE = 120  # higher ages come from placeholder birth dates
STAR_VALUES = (1, 2, 3, 4, 5)
LOW_STARS, HIGH_STARS = (1, 2), (4, 5)


def product_key() -> Column:
    """Return the product URL without its query string, which varies by seller and page. Null if the URL is null."""
    return F.substring_index("product_url", "?", 1)


def review_id(prepare: Callable[[Column], Column] = lambda col: col) -> Column:
    """Return the hash used as a review's deduplication key. Sites provide no ID, and votes change between crawls."""
    key_columns = map(F.col, ("buyer_name", "date", "comment_title", "comment"))
    return digest(*map(prepare, (F.col("source"), product_key(), *key_columns)))


def review_date() -> Column:
    """Parse the review date using the date format of the row's site."""
    return per_site(lambda site: site.review_date(F.col("date")))


# Expression builders for all columns that can be derived from a row's source and raw fields.
DERIVED_COLUMNS: dict[str, Callable[[], Column]] = {
    "review_id": review_id,
    "product_key": product_key,
    "review_date": review_date,
    "review_month": lambda: F.substring(
        review_date().cast("string"), 1, len("yyyy-MM")
    ),
    "stars": lambda: per_site(lambda site: site.stars(F.col("rating"))),
    "likes": lambda: per_site(lambda site: site.likes(F.col("votes_like"))),
    "dislikes": lambda: whole_number(F.col("votes_dislike")),
    "age": lambda: whole_number(F.col("buyer_age")),
    "verified": lambda: per_site(lambda site: site.verified(F.col("verification"))),
    "site_rating": lambda: per_site(
        lambda site: site.site_rating(F.col("total_rating"))
    ),
}


def select_with_derived(reviews: DataFrame, *columns: str) -> DataFrame:
    """Select columns by name, computing any that the input lacks from ``DERIVED_COLUMNS``."""
    existing_columns = set(reviews.columns)
    return reviews.select(
        *(
            name if name in existing_columns else DERIVED_COLUMNS[name]().alias(name)
            for name in columns
        )
    )


def filter_with_product(reviews: DataFrame) -> DataFrame:
    """Keep rows with a non-null product URL."""
    return reviews.filter(F.col("product_url").isNotNull())


def filter_with_comment(reviews: DataFrame) -> DataFrame:
    """Keep rows with a populated comment."""
    return reviews.filter(has_value(F.col("comment")))


def distinct_reviews(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per ``review_id``, with its lineage and the requested raw or derived columns.

    Other columns are pruned before the shuffle, so review text is only shuffled when a report needs it.
    """
    return last_per_key(
        select_with_derived(reviews, "review_id", *LINEAGE_KEY, *columns),
        ["review_id"],
        LINEAGE_KEY,
    )


def star_totals() -> tuple[Column, Column]:
    """Return the ``rated_count`` and ``mean_stars`` aggregates over the ``stars`` column."""
    return F.count("stars").alias("rated_count"), F.avg("stars").alias("mean_stars")


def _title_by_lineage() -> Column:
    """Return a struct of lineage and product title that sorts by lineage. Null if the row has no title."""
    return F.when(
        has_value(F.col("product_title")), F.struct(*LINEAGE_KEY, "product_title")
    )


def latest_title() -> Column:
    """Return the aggregate for a product's latest ``title``, over the output of :func:`deduplicate_with_titles`."""
    return F.max("titled")["product_title"].alias("title")


def deduplicate_with_titles(reviews: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate reviews that have a product, taking the requested columns from each review's latest record.

    Also keeps the latest product title among the duplicates, so reports avoid a second scan of the store.
    """
    product_reviews = select_with_derived(
        filter_with_product(reviews),
        "review_id",
        *PRODUCT_KEY,
        *LINEAGE_KEY,
        "product_title",
        *columns
    )
    latest_values = (
        F.max_by(name, F.struct(*LINEAGE_KEY)).alias(name) for name in columns
    )
    return product_reviews.groupBy("review_id", *PRODUCT_KEY).agg(
        F.max(_title_by_lineage()).alias("titled"), *latest_values
    )


def get_latest_product_titles(reviews: DataFrame) -> DataFrame:
    """Return the latest ``title`` of each product, omitting products that never had one."""
    reviews_with_title = (
        filter_with_product(reviews)
        .filter(has_value(F.col("product_title")))
        .withColumn("titled", _title_by_lineage())
    )
    return (
        select_with_derived(reviews_with_title, *PRODUCT_KEY, "titled")
        .groupBy(*PRODUCT_KEY)
        .agg(latest_title())
    )
