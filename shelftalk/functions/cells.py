"""Helpers for review cells: strings that contain either a value or one of two missing-value markers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftalk.functions.text import extract_full_match

MISSING = "NE"  # the value is missing from this review
NOT_COLLECTED = "n/a"  # the site never provides the value


def has_value(cell: Column) -> Column:
    """Return whether the cell is not null, empty or a missing-value marker. The result is never null."""
    return cell.isNotNull() & ~cell.isin("", MISSING, NOT_COLLECTED)


def given(cell: Column) -> Column:
    """Return the cell if it has a value, otherwise null."""
    return F.when(has_value(cell), cell)


def fill_missing(value: Column) -> Column:
    """Replace null with the ``MISSING`` marker."""
    return F.coalesce(value, F.lit(MISSING))


def value_if_present(is_present: Column, value: Column) -> Column:
    """Return the value, even if null, where ``is_present`` is true, and the ``MISSING`` marker otherwise."""
    return F.when(is_present, value).otherwise(MISSING)


def whole_number(cell: Column) -> Column:
    """Parse a cell of one to nine digits as an integer; return null for any other text."""
    return extract_full_match(cell, "([0-9]{1,9})").try_cast("int")
