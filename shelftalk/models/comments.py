"""Prepare tokenized comments as training data for the text models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk.functions.text import words
from shelftalk.records import distinct_reviews, filter_with_comment
from shelftalk.schemas import LINEAGE_KEY
from shelftalk.workspace import materialize


def tokenize_comments(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return the lineage key, ``columns`` and tokenized ``words`` of each distinct review that has a comment.

    The result is materialized because training scans it several times.
    """
    comments = distinct_reviews(
        filter_with_comment(reviews), *dict.fromkeys([*columns, "comment"])
    )
    return materialize(
        comments.select(*LINEAGE_KEY, *columns, words(F.col("comment")).alias("words")),
        "comments",
    )
