"""Profile the key paths and value types of JSON documents, at any depth and without a schema.

Documents are parsed to VARIANT and flattened level by level, in the JVM and within their own row.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.functions.text import concat_text
from shelftalk.operators.partitions import union_all
from shelftalk.settings import temporarily
from shelftalk.workspace import Workspace, materialize

OBJECT_TYPE = "object"
_LEVELS_PER_PASS = 8
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# The sentinel is random, so input text cannot forge it to close the envelope array early.
_ENVELOPE_SENTINEL = uuid4().hex
_JSON_TYPE_NAMES = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean"}


def _parse_json_strict(text: Column) -> Column:
    """Parse text to VARIANT if it is exactly one JSON value. The envelope array rejects trailing characters."""

    def unwrap(items: Column) -> Column:
        is_valid = (F.size(items) == 2) & (
            F.get(items, 1).try_cast("string") == _ENVELOPE_SENTINEL
        )
        return F.when(is_valid, F.get(items, 0))

    envelope = F.try_parse_json(
        concat_text("[", text, f',"{_ENVELOPE_SENTINEL}"]')
    ).try_cast("array<variant>")
    return F.transform(F.array(envelope), unwrap)[0]


def _build_node(parent: Column, path: Column, value: Column) -> Column:
    """Build a node struct, with ``fields`` set if the value is an object and ``items`` set if it is an array."""
    child_cols = value.try_cast("map<string, variant>").alias("fields"), value.try_cast(
        "array<variant>"
    ).alias("items")
    return F.struct(
        parent.alias("parent"), path.alias("path"), value.alias("value"), *child_cols
    )


def _get_child_nodes(node: Column) -> Column:
    def build_field_node(entry: Column) -> Column:
        return _build_node(
            node["path"], concat_text(node["path"], ".", entry["key"]), entry["value"]
        )

    def build_item_node(item: Column) -> Column:
        return _build_node(
            F.lit(None).cast("string"), concat_text(node["path"], "[]"), item
        )

    field_nodes = F.transform(F.map_entries(node["fields"]), build_field_node)
    item_nodes = F.transform(node["items"], build_item_node)
    return F.coalesce(field_nodes, item_nodes, F.array())


def _describe_node(node: Column) -> Column:
    type_names = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPE_NAMES.items() for name in pair)
    )
    scalar_type = F.coalesce(
        F.try_element_at(type_names, F.schema_of_variant(node["value"])),
        F.lit("number"),
    )
    json_type = (
        F.when(node["fields"].isNotNull(), OBJECT_TYPE)
        .when(node["items"].isNotNull(), "array")
        .otherwise(scalar_type)
    )
    return F.struct(
        node["path"].alias("path"),
        node["parent"].alias("parent"),
        json_type.alias("type"),
    )


def _count_occurrences(sorted_array: Column) -> Column:
    """Run-length encode a sorted array: return its distinct elements, each with an ``occurrences`` count."""

    def encode_runs(run_ends: Column) -> Column:
        def encode_run(end: Column, index: Column) -> Column:
            return sorted_array[end - 1].withField(
                "occurrences", end - F.zeroifnull(F.get(run_ends, index - 1))
            )

        return F.transform(run_ends, encode_run)

    run_ends = F.transform(
        sorted_array,
        lambda item, index: F.when(
            ~item.eqNullSafe(F.get(sorted_array, index + 1)), index + 1
        ),
    )
    return F.transform(
        F.array(F.filter(run_ends, lambda end: end.isNotNull())), encode_runs
    )[0]


def _flatten_levels(df: DataFrame, *, only_objects: bool) -> DataFrame:
    """Flatten the next ``_LEVELS_PER_PASS`` nesting levels.

    Replaces ``parent``, ``path`` and ``json`` with ``found`` (path counts) and ``below`` (values for the next pass).
    """
    passthrough_cols = [
        name for name in df.columns if name not in ("parent", "path", "json")
    ]
    root_nodes = F.transform(
        F.array(_parse_json_strict(F.col("json"))),
        lambda value: _build_node(F.col("parent"), F.col("path"), value),
    )
    level_cols = [f"level_{depth}" for depth in range(_LEVELS_PER_PASS + 1)]
    levels_df = df.withColumn(
        level_cols[0],
        (
            F.filter(root_nodes, lambda node: node["fields"].isNotNull())
            if only_objects
            else root_nodes
        ),
    )
    for parent_col, child_col in zip(level_cols, level_cols[1:]):
        levels_df = levels_df.withColumn(
            child_col, F.flatten(F.transform(parent_col, _get_child_nodes))
        )

    def serialize_node(node: Column) -> Column:
        return node.withField("json", F.to_json(node["value"])).dropFields(
            "value", "fields", "items"
        )

    levels_df = levels_df.withColumn(
        "found", F.sort_array(F.transform(F.concat(*level_cols[:-1]), _describe_node))
    )
    remaining_nodes = F.transform(level_cols[-1], serialize_node).alias("below")
    return levels_df.select(
        *passthrough_cols,
        _count_occurrences(F.col("found")).alias("found"),
        remaining_nodes,
    )


def count_paths(
    documents_df: DataFrame,
    keys: Sequence[str],
    filter_documents: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Count the ``occurrences`` of each ``path`` and value ``type`` in the ``json`` column, grouped by ``keys``.

    A path looks like ``$.products[].sku``. Its ``parent`` is the path of the enclosing object, and is null for ``$``
    and for array elements. Types are array, boolean, null, number, object and string. Text that is not exactly one
    JSON object is ignored, and only the last of an object's duplicate keys is counted.

    ``filter_documents`` can select the documents to count by their other columns. It runs after each document is
    reduced to its distinct paths, so the raw text is not shuffled.
    """
    spark, count_dfs = documents_df.sparkSession, []
    roots_df = documents_df.withColumns(
        {"parent": F.lit(None).cast("string"), "path": F.lit("$")}
    )
    with temporarily(spark, _ALLOW_DUPLICATE_KEYS_CONF, "true"), Workspace(
        spark
    ) as workspace:
        flattened_df = workspace.keep(
            filter_documents(_flatten_levels(roots_df, only_objects=True)), "paths"
        )
        while True:
            count_dfs.append(flattened_df.select(*keys, F.inline("found")))
            remaining_df = flattened_df.select(*keys, F.inline("below"))
            if remaining_df.isEmpty():
                break
            flattened_df = workspace.keep(
                _flatten_levels(remaining_df, only_objects=False), "paths"
            )
        grouped_counts = union_all(count_dfs).groupBy(*keys, "path", "parent", "type")
        return materialize(
            grouped_counts.agg(F.sum("occurrences").alias("occurrences")), "path-counts"
        )
