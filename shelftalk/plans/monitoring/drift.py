"""Schema drift detection for the sites' JSON. Without it, a renamed or retyped field silently reads as null."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftalk.collection.responses import first_answers, is_response_candidate
from shelftalk.functions.dates import to_utc_date
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.json_paths import OBJECT_TYPE, count_paths
from shelftalk.operators.partitions import spread
from shelftalk.schemas import PAGE_KEY
from shelftalk.sites import ALL_SITES
from shelftalk.sites.base import REVIEWS
from shelftalk.sources.dataset import Dataset

_PAGE_TYPE_KEY = ["source", "kind"]


def count_daily_paths(captures: DataFrame) -> DataFrame:
    """Count the paths and types in usable responses from JSON sites, by site, page kind and UTC ``fetch_day``."""
    json_sites = [
        site.code
        for site in ALL_SITES.values()
        if isinstance(site.formats[REVIEWS], str)
    ]
    responses = spread(
        captures.filter(F.col("source").isin(json_sites) & is_response_candidate()),
        "capture_id",
    ).select(
        *PAGE_KEY,
        "capture_id",
        *_PAGE_TYPE_KEY,
        to_utc_date(F.col("fetched_at")).alias("fetch_day"),
        F.col("body").alias("json"),
    )
    return count_paths(responses, [*_PAGE_TYPE_KEY, "fetch_day"], first_answers)


def detect_schema_drift(paths: DataFrame) -> DataFrame:
    """Return the keys in :func:`count_daily_paths` that were ``added``, ``removed`` or ``retyped`` since ``previous_day``.

    A key is compared only across days on which its parent object occurs, since other days carry no information about
    it. A key that is always null has no type and is not reported as retyped.
    """
    parent_window = Window.partitionBy(*_PAGE_TYPE_KEY, "parent").orderBy("fetch_day")
    parent_days = paths.filter(F.col("type") == OBJECT_TYPE).select(
        *_PAGE_TYPE_KEY, F.col("path").alias("parent"), "fetch_day"
    )
    adjacent_days = {
        "previous_day": F.lag("fetch_day").over(parent_window),
        "next_day": F.lead("fetch_day").over(parent_window),
    }
    types = F.sort_array(F.collect_set(F.nullif("type", F.lit("null")))).alias("types")
    daily_keys = paths.filter(F.isnotnull("parent")).groupBy(
        *_PAGE_TYPE_KEY, "path", "fetch_day"
    )
    daily_keys = daily_keys.agg(
        F.min("parent").alias("parent"),
        F.sum("occurrences").alias("occurrences"),
        types,
    )
    current = lookup_join(
        daily_keys,
        parent_days.distinct().withColumns(adjacent_days),
        [*_PAGE_TYPE_KEY, "parent", "fetch_day"],
    )

    # Shift each observation to its parent object's next day to avoid a cross join of keys and days.
    join_keys = [*_PAGE_TYPE_KEY, "path", "fetch_day", "previous_day"]
    previous = current.select(
        *_PAGE_TYPE_KEY, "path", "next_day", "fetch_day", "occurrences", "types"
    )
    previous = previous.toDF(*join_keys, "previous_occurrences", "previous_types")
    is_retyped = (
        (F.size("types") > 0)
        & (F.size("previous_types") > 0)
        & (F.col("types") != F.col("previous_types"))
    )
    change = (
        F.when(F.isnull("previous_types"), "added")
        .when(F.isnull("types"), "removed")
        .when(is_retyped, "retyped")
    )
    return (
        current.join(previous, join_keys, "full")
        .select(
            *join_keys,
            change.alias("change"),
            *(
                F.zeroifnull(name).alias(name)
                for name in ("occurrences", "previous_occurrences")
            ),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("types", "previous_types")
            ),
        )
        .dropna(subset=["fetch_day", "previous_day", "change"])
    )


def json_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report JSON keys that were added, removed or changed type, by site, page kind and day."""
    return detect_schema_drift(count_daily_paths(Dataset(spark, data_dir).captures))
