"""Running sums and row numbers over groups too large for one window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftalk.operators.joins import lookup_join
from shelftalk.workspace import materialize


def _sum_preceding(
    value: Column, keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each key, ordered by ``block``, then ``order``.

    ``block`` splits a key's rows into consecutive blocks of bounded size. Each block is summed independently,
    so the per-key window only processes one total per block.
    """
    blocked_df = df.withColumn("block", block)
    block_keys = [*keys, "block"]
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(F.sum(value).alias("block_sum"))
        .select(
            *block_keys,
            _sum_preceding(F.col("block_sum"), keys, ["block"]).alias("block_offset"),
        )
    )
    return (
        blocked_df.join(offsets_df, block_keys)
        .withColumn(
            output_col, F.col("block_offset") + _sum_preceding(value, block_keys, order)
        )
        .select(*df.columns, output_col)
    )


def with_row_numbers(
    df: DataFrame, output_col: str, *, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add 1-based row numbers within each key, for a unique ``order`` that has no natural blocks.

    A single range-partitioned sort distributes even a skewed key evenly. The result is materialized so that
    row positions cannot change when a task is retried.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order).select(
            "*",
            F.spark_partition_id().alias("block"),
            F.monotonically_increasing_id().alias("slot"),
        ),
        "sorted",
    )
    return assign_row_numbers_from_slots(sorted_df, output_col, keys=keys)


def assign_row_numbers_from_slots(
    df: DataFrame, output_col: str, *, keys: Sequence[str]
) -> DataFrame:
    """Replace ``block`` and ``slot`` in a materialized table with 1-based row numbers per key, in that order.

    A key's slots must be consecutive within each block. Only the per-block offsets are exchanged, not the rows.
    """
    block_keys = [*keys, "block"]
    offsets_df = (
        df.groupBy(*block_keys)
        .agg(F.count("*").alias("size"), F.min("slot").alias("first_slot"))
        .select(
            *block_keys,
            (
                _sum_preceding(F.col("size"), keys, ["block"]) - F.col("first_slot")
            ).alias("shift"),
        )
    )
    joined_df = lookup_join(df, materialize(offsets_df, "shifts"), block_keys)
    return joined_df.select(
        *df.drop("block", "slot").columns,
        (F.col("slot") + F.col("shift") + 1).alias(output_col),
    )
