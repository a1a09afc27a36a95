"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelftalk.llm.arrays import byte_lengths, slice_by_size

TEXT_BATCH_BYTES = 2 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return the columns of ``df`` except ``names``, which must be lowercase and are matched case-insensitively."""
    return [column(name) for name in df.columns if name.lower() not in names]


def row_hash(df: DataFrame) -> Column:
    """Hash all columns for use as a deterministic tiebreaker. Spark cannot hash maps, so they are converted to JSON."""
    return F.xxhash64(
        *(
            F.to_json(column(name)) if "map<" in dtype else column(name)
            for name, dtype in df.dtypes
        )
    )


def map_text_batches(
    df: DataFrame, text_col: str, schema: str, batch_fn: Callable[[pa.Array], list]
) -> DataFrame:
    """Apply ``batch_fn`` to a text column and add or replace the columns in ``schema``, without a shuffle.

    ``batch_fn`` receives whole texts in batches of about 2 MB, with nulls replaced by empty strings, and returns one
    sequence of values per output column. Only the text column is serialized to Python.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(batch_fn(texts), arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    @F.arrow_udf(output_schema)
    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            process_batch(texts[batch_slice])
            for batch_slice in slice_by_size(byte_lengths(texts), TEXT_BATCH_BYTES)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Wrap the UDF in a generator so it is evaluated only once, even if a downstream filter references its output.
    return df.select(
        *columns_except(df, *output_schema.names),
        F.inline(F.array(process_texts(text_or_empty(text_col))))
    )
