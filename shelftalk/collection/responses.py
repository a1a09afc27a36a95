"""Select one response per run and URL from multiple fetch attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.operators.groups import first_per_key
from shelftalk.schemas import PAGE_KEY
from shelftalk.sites import ALL_SITES
from shelftalk.sites.base import REVIEWS

HTTP_OK = 200


def is_failure() -> Column:
    """Return whether a fetch attempt ended in a transport error or a non-200 status. Never null."""
    return ~F.col("http_status").eqNullSafe(HTTP_OK)


def is_response_candidate() -> Column:
    """Return whether an attempt can be the response: status 200, or any status if the body reports the outcome."""
    sites_with_body_status = [
        site.code for site in ALL_SITES.values() if site.reviews_carry_status
    ]
    accepts_any_status = F.col("source").isin(sites_with_body_status) & (
        F.col("kind") == REVIEWS
    )
    status = F.col("http_status")
    return status.isNotNull() & ((status == HTTP_OK) | accepts_any_status)


def body() -> Column:
    """Return the response body, or an empty string if it is null."""
    return F.coalesce("body", F.lit(""))


def body_chars() -> Column:
    """Return the length of the response body in characters."""
    return F.length(body()).cast("long")


def first_answers(answers: DataFrame) -> DataFrame:
    """Deduplicate response candidates by run and URL, keeping the one with the lowest ``capture_id``.

    Extract the required fields and drop the bodies before calling this, so that bodies are never shuffled.
    """
    return first_per_key(answers, PAGE_KEY, ["capture_id"])
