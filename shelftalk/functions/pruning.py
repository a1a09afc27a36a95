"""Pushdown filters that enable page skipping in scans of sorted Parquet files."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many values, planning an IN filter costs more than the pushdown saves.
MAX_PUSHDOWN_VALUES = 1024
_VALUES_PER_IN_LIST = 8


def isin_with_pushdown(column_name: str, values: Sequence[int]) -> Column:
    """Build an IN predicate on a bigint column that Parquet can use to skip pages.

    For a large IN list, Parquet checks only the list's min and max against each page. The values are therefore repeated
    as a balanced OR tree of short lists, which it checks individually. The full list comes first to reject rows quickly.
    """

    def build_in_clause(subset: Sequence[int]) -> str:
        return f"`{column_name}` IN ({', '.join(f'{value:d}L' for value in subset)})"

    def build_or_tree(subset: Sequence[int]) -> str:
        return (
            build_in_clause(subset)
            if len(subset) <= _VALUES_PER_IN_LIST
            else f"({build_or_tree(subset[::2])} OR {build_or_tree(subset[1::2])})"
        )

    return (
        F.expr(f"{build_in_clause(values)} AND {build_or_tree(values)}")
        if values
        else F.lit(False)
    )
