"""Build CASE WHEN expressions from (condition, value) pairs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value of the first (condition, value) pair whose condition is true, or null if none is."""
    first, *rest = cases
    case_expr = F.when(*first)
    for case in rest:
        case_expr = case_expr.when(*case)
    return case_expr
