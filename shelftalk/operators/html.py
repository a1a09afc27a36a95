"""Extract fields and repeated records from a DataFrame of HTML pages.

Spark has no lenient HTML parser, so this is the one place where rows are sent to Python workers, in Arrow batches.
Parsing needs no shuffle, and only the extracted values are returned to the JVM.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from shelftalk.operators import markup
from shelftalk.operators.markup import ElementSelector, Field, Layout, PageParser
from shelftalk.operators.partitions import spread

# Pickle the module by value so that workers do not need this package installed.
cloudpickle.register_pickle_by_value(markup)

_MAX_SLICE_BYTES = 256 << 10


def text(*path: ElementSelector) -> Field:
    """Select an element's text: untrimmed, with entities decoded, excluding comments, scripts and styles. Null if absent."""
    return Field(path, "text")


def attribute(name: str, *path: ElementSelector) -> Field:
    """Select an attribute's value, or null if it or its element is absent. An empty path refers to the record itself."""
    return Field(path, "attribute", name.lower())


def exists(*path: ElementSelector) -> Field:
    """Check whether an element exists, even if it is empty."""
    return Field(path, "exists")


def _build_fields_schema(fields: dict[str, Field]) -> StructType:
    return StructType(
        [
            StructField(
                name, BooleanType() if field.reads == "exists" else StringType()
            )
            for name, field in fields.items()
        ]
    )


def _build_layout_schema(layout: Layout) -> StructType:
    schema = _build_fields_schema(layout.fields)
    return (
        schema.add("records", ArrayType(_build_fields_schema(layout.record_fields)))
        if layout.record
        else schema
    )


def _make_batch_parser(
    layout: Layout,
) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    """Return a function that parses batches of pages in slices of about ``_MAX_SLICE_BYTES``, plus at most one page.

    Pages and extracted values use many times more memory as Python objects, so only one slice is converted at a time.
    """
    arrow_type = to_arrow_type(_build_layout_schema(layout))
    max_slice_bytes = _MAX_SLICE_BYTES

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = PageParser(layout)
        for pages in batches:
            sizes = pc.binary_length(pages).fill_null(0).to_numpy()
            slice_ids = (sizes.cumsum(dtype=np.int64) - sizes) // max_slice_bytes
            for start, end in pairwise(
                [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(pages)]
            ):
                texts = pages[start:end].to_numpy(zero_copy_only=False)
                yield pa.array(
                    [None if page is None else parser.read(page) for page in texts],
                    arrow_type,
                )

    return parse_batches


def parse_html(html: Column, layout: Layout) -> Column:
    """Parse HTML into a struct of the layout's fields, with its records in the array ``records``. Null for null HTML.

    Spark evaluates all such columns of one projection in a single round trip to Python.
    """
    parse_batches = _make_batch_parser(layout)

    @F.arrow_udf(_build_layout_schema(layout))
    def read_html(pages: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(parse_batches(iter([pages]))))

    return read_html(html)


def _parse_html_streaming(html: Column, layout: Layout) -> Column:
    """Like :func:`parse_html`, but emit each slice as soon as it is parsed. Each column needs its own Python round trip."""
    return F.arrow_udf(_make_batch_parser(layout), _build_layout_schema(layout))(html)


def extract_fields(
    pages: DataFrame, key: str, fields: dict[str, Field], html_col: str = "html"
) -> DataFrame:
    """Return one row per page, with its ``key`` and one column per field. Null HTML is treated as an empty page."""
    page = _parse_html_streaming(F.coalesce(html_col, F.lit("")), Layout(fields))
    return (
        spread(pages.select(key, html_col), key)
        .select(key, page.alias("page"))
        .select(key, "page.*")
    )


def extract_records(
    pages: DataFrame,
    key: str,
    record_selector: ElementSelector,
    fields: dict[str, Field],
    html_col: str = "html",
) -> DataFrame:
    """Return one row per matching element, including nested ones, with ``key``, ``pos`` in document order and its fields."""
    records = _parse_html_streaming(
        F.col(html_col), Layout({}, record_selector, fields)
    )["records"]
    return (
        spread(pages.select(key, html_col), key)
        .select(key, F.posexplode(records).alias("pos", "record"))
        .select(key, "pos", "record.*")
    )
