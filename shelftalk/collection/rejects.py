"""Identify rejected pages, listing entries and reviews, and define which reject reasons fail a run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.operators.partitions import union_all

NO_RESPONSE = "no_response"  # A required page has no response
BAD_BODY = "bad_body"  # The response body is malformed JSON or lacks required markup
BAD_REVIEW = "bad_review"  # A review lacks a required field, so the site's markup may have changed
BAD_LINK = "bad_link"  # A listing entry has no usable link
UNDATED = "undated"  # A review has no calendar date to compare with the cutoff
FATAL_REASONS = (NO_RESPONSE, BAD_BODY, BAD_REVIEW)

PAGE_LEVEL_POS = (
    -1
)  # Sentinel position for errors not tied to a specific entry or review


def _reject_struct(pos: Column | int, reason: Column | str) -> Column:
    return F.struct(F.lit(pos).alias("pos"), F.lit(reason).alias("reason"))


def review_validation_errors(reviews: Column) -> Column:
    """Return the ``pos`` and ``reason`` of each malformed or undated review in the array, without reading its text."""
    reasons = F.zip_with(
        reviews["broken"],
        reviews["review_date"],
        lambda is_malformed, review_date: F.when(is_malformed, BAD_REVIEW).when(
            review_date.isNull(), UNDATED
        ),
    )
    errors = F.transform(
        reasons,
        lambda reason, pos: F.when(reason.isNotNull(), _reject_struct(pos, reason)),
    )
    return F.array_compact(errors)


def find_rejects(
    listing_pages: DataFrame, products: DataFrame, review_pages: DataFrame
) -> DataFrame:
    """Return the rejects found during traversal, deduplicated across the listing entries that lead to them."""
    has_url = F.isnotnull("url")
    page_reject_reason = F.when(F.isnull("capture_id"), NO_RESPONSE).otherwise(BAD_BODY)
    errors = (
        F.when(
            has_url & ~F.col("usable"),
            F.array(_reject_struct(PAGE_LEVEL_POS, page_reject_reason)),
        )
        .when(
            ~has_url & F.isnull("review_ref"),
            F.array(_reject_struct(F.col("product_pos"), BAD_LINK)),
        )
        .when(F.col("is_read"), F.col("flaws"))
    )
    return (
        union_all([listing_pages, products, review_pages])
        .select(
            "run_id",
            F.coalesce("url", "listed_at").alias("url"),
            "source",
            F.inline(errors),
        )
        .distinct()
        .select("run_id", "url", "pos", "source", "reason")
        .withColumn("fails_run", F.col("reason").isin(*FATAL_REASONS))
    )
