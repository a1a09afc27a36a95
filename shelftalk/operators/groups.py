"""Select the first, last or top N rows per key without shuffling all of a key's rows to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order_by)).alias("picked"), *aggregates
    )
    return aggregated.select(
        *(f"{name}.*" if name == "picked" else name for name in aggregated.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus ``aggregates`` computed over all of the key's rows.

    Partial aggregation emits one candidate per key from each task, so no task holds a whole group.
    """
    return _select_row_per_key(F.min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but return the last row per key."""
    return _select_row_per_key(F.max_by, df, keys, order_by, aggregates)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= limit)
