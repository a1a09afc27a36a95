"""Product ratings that are updated incrementally, without rescanning the review store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.operators.groups import last_per_key
from shelftalk.operators.partitions import union_all
from shelftalk.records import select_with_derived, star_totals
from shelftalk.schemas import LINEAGE_KEY, LINEAGE_SCHEMA, PRODUCT_KEY
from shelftalk.sources.keyed_table import KeyedTable

_REVIEW_KEY = ["review_id", *PRODUCT_KEY]
_COPY_KEY = [*_REVIEW_KEY, *LINEAGE_KEY]
_COPIES_SCHEMA = (
    f"review_id binary, source string, product_key string, {LINEAGE_SCHEMA}, stars int, review_date date, "
    "stored boolean"
)
_RATINGS_SCHEMA = (
    "source string, product_key string, review_count bigint, rated_count bigint, mean_stars double, "
    "newest_review_date date"
)


def select_rating_inputs(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns needed for ratings, which exclude review text. Reviews without a product key are dropped."""
    return select_with_derived(
        reviews, *_COPY_KEY, "stars", "review_date", *extra_cols
    ).filter(F.isnotnull("product_key"))


class RatingTables:
    """Per-product ratings, plus the rating inputs of every copy of a review, keyed by fingerprint and lineage.

    The copies are bucketed and sorted by product, so a merge reads only the parts of the table that hold the affected
    products. Unless ``buckets`` is set, the bucket count grows with the table.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        bucket_spec = {"buckets": buckets, "bucket_keys": PRODUCT_KEY}
        self._copies = KeyedTable(
            spark, f"{folder}/copies", _COPIES_SCHEMA, _COPY_KEY, **bucket_spec
        )
        self._ratings = KeyedTable(
            spark, f"{folder}/ratings", _RATINGS_SCHEMA, PRODUCT_KEY, **bucket_spec
        )

    def merge(self, reviews: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
        """Upsert stored reviews, new or already seen, and return the updated ratings of the affected products.

        ``deleted`` holds rows that were removed from the store. Unless they also appear in ``reviews``, an earlier copy
        is counted instead. A product with no remaining reviews is returned with a count of zero.
        """
        updates = [select_rating_inputs(reviews).withColumn("stored", F.lit(True))]
        if deleted is not None:
            updates.append(
                select_rating_inputs(deleted).select(
                    *_COPY_KEY, F.lit(False).alias("stored")
                )
            )
        copies = self._copies.read_matching(self._copies.upsert(union_all(updates)))
        latest_date = F.max("review_date").alias("newest_review_date")
        return self._ratings.upsert(
            last_per_key(copies, _REVIEW_KEY, ["stored", *LINEAGE_KEY])
            .groupBy(*PRODUCT_KEY)
            .agg(
                F.count_if("stored").alias("review_count"), *star_totals(), latest_date
            )
        )

    def read(self) -> DataFrame:
        """Return the current rating of every product that has reviews."""
        return self._ratings.read().filter(F.col("review_count") > 0)
