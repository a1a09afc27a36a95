"""Filter wide rows by a narrow selection without shuffling the wide rows.

The selection is encoded as a bitmap with 64 rows per word, which can be broadcast when a list of keys would be too large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.workspace import Workspace

ROW_ID = "row_id"
_MOST_BROADCAST_WORDS = 1 << 20


def _words(rows: DataFrame, number: Column) -> DataFrame:
    """Build a sparse bitmap of the ``number`` values, omitting all-zero words."""
    return rows.groupBy(F.shiftright(number, 6).alias("word")).agg(
        F.bit_or(_bit_mask(number)).alias("bits")
    )


def _bit_mask(number: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )


def _filter_by_bitmap(
    rows: DataFrame, number: Column, words: DataFrame, *, is_set: bool
) -> DataFrame:
    joined = rows.withColumn("word", F.shiftright(number, 6)).join(
        words, "word", "left"
    )
    return joined.filter(
        (F.zeroifnull("bits").bitwiseAND(_bit_mask(number)) != 0) == is_set
    ).select(*rows.columns)


def with_row_ids(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Add a unique ``row_id`` to each row and materialize the result."""
    return workspace.keep(
        rows.withColumn(ROW_ID, F.monotonically_increasing_id()), "numbered"
    )


def filter_by_row_ids(df: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_row_ids` to ``selected_ids``. Inputs of up to 67 million rows are not shuffled."""
    bitmap = _words(selected_ids, F.col(ROW_ID))
    can_broadcast = df.count() <= 64 * _MOST_BROADCAST_WORDS
    return _filter_by_bitmap(
        df, F.col(ROW_ID), F.broadcast(bitmap) if can_broadcast else bitmap, is_set=True
    ).drop(ROW_ID)


def split_by_bloom_filter(
    rows: DataFrame,
    wanted: DataFrame,
    keys: Sequence[str],
    most_words: int = _MOST_BROADCAST_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose keys may be in ``wanted`` and those whose keys are not. Only the former need a join.

    Keys are hashed into a bitmap of bounded size, so the false positive rate grows with the number of keys in ``wanted``.
    """
    bit_index = F.pmod(
        F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys)),
        F.lit(64 * most_words),
    )
    bitmap = F.broadcast(_words(wanted, bit_index))
    return _filter_by_bitmap(rows, bit_index, bitmap, is_set=True), _filter_by_bitmap(
        rows, bit_index, bitmap, is_set=False
    )
