"""Compare the sites' JSON with the parser schemas to find ignored keys, missing keys and breaking changes."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from shelftalk.operators.joins import lookup_join
from shelftalk.operators.json_paths import OBJECT_TYPE
from shelftalk.plans.monitoring.drift import count_daily_paths, detect_schema_drift
from shelftalk.sites import ALL_SITES
from shelftalk.sources.dataset import Dataset

_PAGE_TYPE_KEY = ["source", "kind"]
_PATH_KEY = [*_PAGE_TYPE_KEY, "path"]
# Leaf values are decoded as strings, so a change from number to string is not a breaking change.
_SCALAR_TYPES = ["boolean", "number", "string"]
_COMPATIBLE_JSON_TYPES = {StructType: [OBJECT_TYPE], ArrayType: ["array"]}


def _walk_schema_paths(
    path: str, data_type: DataType, map_formats: Mapping[str, str]
) -> Iterator[tuple[str, str, list[str]]]:
    if isinstance(data_type, ArrayType):
        yield from _walk_schema_paths(f"{path}[]", data_type.elementType, map_formats)
    for field in data_type.fields if isinstance(data_type, StructType) else ():
        field_type = (
            StructType.fromDDL(map_formats[field.name])
            if isinstance(field.dataType, MapType)
            else field.dataType
        )
        yield f"{path}.{field.name}", path, _COMPATIBLE_JSON_TYPES.get(
            type(field_type), _SCALAR_TYPES
        )
        yield from _walk_schema_paths(f"{path}.{field.name}", field_type, map_formats)


def get_expected_paths(spark: SparkSession) -> DataFrame:
    """Return each ``path`` in the JSON sites' schemas, with its ``parent`` and its ``readable`` JSON types."""
    rows = [
        (site.code, kind, *path_info)
        for site in ALL_SITES.values()
        for kind, schema in site.formats.items()
        if isinstance(schema, str)
        for path_info in _walk_schema_paths(
            "$", StructType.fromDDL(schema), site.map_formats
        )
    ]
    return spark.createDataFrame(
        rows,
        "source string, kind string, path string, parent string, readable array<string>",
    )


def compute_schema_coverage(paths: DataFrame) -> DataFrame:
    """Return each key in :func:`count_daily_paths` or the schemas with its ``status``: read, ignored or unseen.

    An unseen key is expected but never observed. ``holders`` counts the key's parent objects. An unseen key with many
    parent objects was probably renamed before the first capture, which day-to-day drift detection cannot catch.
    """
    occurrences = F.col("occurrences")
    observed = paths.filter(F.isnotnull("parent")).groupBy(*_PATH_KEY, "parent")
    observed = observed.agg(
        F.sum(occurrences).alias("occurrences"),
        F.sum(F.when(F.col("type") == "null", occurrences)).alias("nulls"),
        F.sort_array(F.collect_set(F.nullif("type", F.lit("null")))).alias("types"),
        F.min("fetch_day").alias("first_day"),
        F.max("fetch_day").alias("last_day"),
    )
    parents = paths.filter(F.col("type") == OBJECT_TYPE).groupBy(
        *_PAGE_TYPE_KEY, F.col("path").alias("parent")
    )
    all_keys = observed.join(
        get_expected_paths(paths.sparkSession), [*_PATH_KEY, "parent"], "full"
    )
    status = (
        F.when(F.isnull("readable"), "ignored")
        .when(occurrences.isNull(), "unseen")
        .otherwise("read")
    )
    return lookup_join(
        all_keys,
        parents.agg(F.sum(occurrences).alias("holders")),
        [*_PAGE_TYPE_KEY, "parent"],
        "left",
    ).select(
        *_PATH_KEY,
        status.alias("status"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("holders", "occurrences", "nulls")
        ),
        F.coalesce("types", F.array()).alias("types"),
        "first_day",
        "last_day",
    )


def find_breaking_changes(drift: DataFrame) -> DataFrame:
    """Filter :func:`detect_schema_drift` output to expected keys that were removed or gained an incompatible type.

    A removed key's ``successor`` is the unexpected key with the same types added to its parent object that day, if any.
    Among several candidates, the smallest Levenshtein distance wins, with ties broken by name.
    """
    change = F.col("change")
    parent_day_key = [*_PAGE_TYPE_KEY, "holder", "fetch_day"]
    changes = lookup_join(
        drift, get_expected_paths(drift.sparkSession), _PATH_KEY, "left"
    )
    changes = changes.withColumn("holder", F.regexp_replace("path", r"\.[^.]*\z", ""))
    new_incompatible_types = F.array_except(
        F.array_except("types", "readable"), "previous_types"
    )
    breaking_changes = changes.filter(
        F.isnotnull("readable")
        & ((change == "removed") | (F.size(new_incompatible_types) > 0))
    )

    added_keys = changes.filter(F.isnull("readable") & (change == "added"))
    added_keys = added_keys.select(
        *parent_day_key,
        F.col("types").alias("previous_types"),
        F.col("path").alias("successor"),
    )
    # Join fan-out is bounded: an object has only a few expected keys, however many keys are added to it.
    candidates = lookup_join(
        added_keys,
        breaking_changes.filter(change == "removed"),
        [*parent_day_key, "previous_types"],
    )
    closest_match = F.min_by(
        "successor", F.struct(F.levenshtein("path", "successor"), "successor")
    ).alias("successor")
    successors = candidates.groupBy(*_PATH_KEY, "fetch_day").agg(closest_match)
    return breaking_changes.join(successors, [*_PATH_KEY, "fetch_day"], "left").select(
        *drift.columns, "successor"
    )


def parser_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every observed or expected JSON key and how often it occurs."""
    return compute_schema_coverage(count_daily_paths(Dataset(spark, data_dir).captures))


def parser_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which an expected JSON key was removed or became unreadable, with its likely new name."""
    return find_breaking_changes(
        detect_schema_drift(count_daily_paths(Dataset(spark, data_dir).captures))
    )
