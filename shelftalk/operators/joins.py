"""Joins that tolerate key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, casting them to their types in ``df`` so that both sides produce the same hash."""
    types = dict(df.dtypes)
    cast_keys = ", ".join(f"CAST(`{key}` AS {types[key]})" for key in keys)
    return F.expr(f"xxhash64({cast_keys})")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup_df`` onto ``df`` so that a hot key in ``df`` is split across many tasks.

    Spark broadcasts ``lookup_df`` if its runtime size allows. Otherwise adaptive query execution splits skewed
    partitions, but only when no adjacent aggregate or window reuses the join's shuffle. Adding the key
    hash to the join condition gives the join its own shuffle, so the split is always possible.
    """
    key_hash = _key_hash(df, keys)
    left = df.withColumn("key_hash", key_hash)
    right = lookup_df.withColumn("key_hash", key_hash)
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], piece_rows: int = 64
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, where one key's output would overload a single task.

    A key's right rows are salted into buckets of about ``piece_rows`` rows, and its left rows are replicated to each
    bucket. Every matching pair still appears exactly once, and non-skewed keys stay in a single bucket.
    """
    num_buckets = F.col("pieces")
    bucket_counts = right.groupBy(*keys).agg(
        F.ceil(F.count("*") / piece_rows).alias("pieces")
    )
    salted = lookup_join(right, bucket_counts, keys).withColumn(
        "piece", F.pmod(F.xxhash64(*right.columns), num_buckets)
    )
    replicated = lookup_join(left, bucket_counts, keys).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # Force a sort-merge join so the shuffle distributes the buckets; a broadcast join would leave them in one task.
    return replicated.join(salted.hint("merge"), [*keys, "pieces", "piece"]).drop(
        "pieces", "piece"
    )


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the latest ``history`` entry strictly before each row as the struct column ``output_col``.

    Both sides need ``keys`` and the first ``order_by`` column; the remaining columns break ties between entries. Nulls
    sort first, and the result is null if no entry precedes the row. The two sides are unioned and sorted once, which
    avoids joining each row to all entries for its key. Each key is processed by a single task, so this suits keys
    whose row count is bounded by the calendar.
    """
    entries = history.select(*keys, order_by[0], F.struct("*").alias(output_col))
    window = Window.partitionBy(*keys).orderBy(
        order_by[0],
        F.isnotnull(output_col),
        *(f"{output_col}.{field}" for field in order_by[1:]),
    )
    last_entry = F.last(output_col, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    unioned = df.unionByName(entries, allowMissingColumns=True)
    return (
        unioned.withColumns({"is_row": F.isnull(output_col), output_col: last_entry})
        .filter("is_row")
        .drop("is_row")
    )
