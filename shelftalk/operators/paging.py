"""Pagination helpers: generate page numbers and find where a chain of "next" links ends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.operators.partitions import get_shuffle_partitions

_NUMBERS_PER_BLOCK = 4096


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column, *, keys: Sequence[str]
) -> DataFrame:
    """Emit one row per number from ``first`` to ``last`` inclusive, dropping rows whose range is empty or null.

    Ranges are split into blocks and repartitioned by ``keys`` and block start, so a very long range causes no skew.
    """
    start = F.col("range_start")
    end = F.col("range_end")
    blocks_df = (
        df.withColumns(
            {"range_start": first.cast("long"), "range_end": last.cast("long")}
        )
        .filter(start <= end)
        .withColumn(
            "range_start", F.explode(F.sequence(start, end, F.lit(_NUMBERS_PER_BLOCK)))
        )
        .repartition(get_shuffle_partitions(df), *keys, start)
    )
    numbers = F.sequence(
        start.cast("int"), F.least(end, start + (_NUMBERS_PER_BLOCK - 1)).cast("int")
    )
    return blocks_df.select(*df.columns, F.explode(numbers).alias(output_col))


def find_pagination_ends(
    pages_df: DataFrame, keys: Sequence[str], page_number: Column, has_next: Column
) -> DataFrame:
    """Find each key's first page, counting from 1, that is missing or has no next page.

    Returns the keys, that page's ``end_number``, and ``end_found``: whether the page exists. Every page emits its
    candidate end numbers, so two aggregations suffice and no chain has to be sorted in a single task.
    """

    def build_candidate(number: Column, exists: bool, continues: Column) -> Column:
        return F.struct(
            number.alias("number"),
            F.lit(exists).alias("found"),
            continues.alias("goes_on"),
        )

    no_next = F.lit(False)
    candidates = F.array(
        build_candidate(F.lit(1), False, no_next),
        build_candidate(page_number, True, has_next),
        build_candidate(page_number + 1, False, no_next),
    )
    return (
        pages_df.select(*keys, F.inline(candidates))
        .groupBy(*keys, "number")
        .agg(F.bool_or("found").alias("found"), F.bool_or("goes_on").alias("goes_on"))
        .filter(~F.col("goes_on"))
        .groupBy(*keys)
        .agg(
            F.min("number").alias("end_number"),
            F.min_by("found", "number").alias("end_found"),
        )
    )
