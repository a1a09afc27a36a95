"""Partitioning and parallelism helpers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def get_task_slots(df: DataFrame) -> int:
    """Return the number of tasks the session can run concurrently."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, with a minimum of one per core.

    Use it to shuffle rows that are small but expensive to process, which AQE would otherwise coalesce by byte size.
    """
    return max(
        get_task_slots(df),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


def spread(scan_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores ahead of expensive per-row work.

    Only a scan with at most half as many partitions as cores is repartitioned, so large tables avoid the shuffle.
    """
    task_slots = get_task_slots(scan_df)
    return (
        scan_df
        if 2 * scan_df.rdd.getNumPartitions() > task_slots
        else scan_df.repartition(task_slots, *keys)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
