"""Parquet input tables and DataFrame assertions for tests."""

from functools import cache, cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support.cells import CELL_COLUMNS, LINEAGE_COLUMNS
from tests.support.sequential import SequentialCollection

_ID = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
SCHEMAS = {
    "sites": {"source": _TEXT, "host": _TEXT, "review_prefix": _TEXT},
    "feeds": {"feed_id": _ID, "source": _TEXT, "listing_url": _TEXT},
    "runs": {"run_id": _ID, "feed_id": _ID, "source": _TEXT, "run_date": pa.date32()},
    "checkpoints": {"run_id": _ID, "feed_id": _ID, "cutoff": _TEXT},
    "captures": {
        "capture_id": _ID,
        "source": _TEXT,
        "run_id": _ID,
        "kind": _TEXT,
        "url": _TEXT,
        "http_status": _INT,
        "fetched_at": pa.timestamp("us", "UTC"),
        "body": _TEXT,
    },
    "reviews": {
        "run_id": _ID,
        **dict.fromkeys(LINEAGE_COLUMNS[1:], _INT),
        "source": _TEXT,
        **dict.fromkeys(CELL_COLUMNS, _TEXT),
    },
    "sheet_rows": {
        "sheet_id": _ID,
        "row_no": _INT,
        "source": _TEXT,
        "cells": pa.list_(_TEXT),
    },
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
}


class InputTables:
    """A directory of input tables, exposed as a path, Python rows, SQL views or a ``SequentialCollection``."""

    def __init__(self, folder):
        self.path = str(folder)
        self.collection = cache(
            lambda **options: SequentialCollection(self.rows, **options)
        )

    @classmethod
    def write(cls, folder, **rows):
        """Write the given rows as Parquet tables. Tables that are not specified are written empty."""
        Path(folder).mkdir(parents=True, exist_ok=True)
        for name, columns in SCHEMAS.items():
            pq.write_table(
                pa.Table.from_pylist(rows.get(name, []), pa.schema(columns)),
                f"{folder}/{name}.parquet",
            )
        return cls(folder)

    @cached_property
    def rows(self):
        return {
            name: pq.read_table(f"{self.path}/{name}.parquet").to_pylist()
            for name in SCHEMAS
        }

    def sql(self, statement):
        with duckdb.connect() as connection:
            for table_path in Path(self.path).glob("*.parquet"):
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
                )
            result = connection.execute(statement)
            columns = [column[0] for column in result.description]
            return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_rows_equal(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, ignoring order and extra keys in ``expected``."""

    def project_and_sort(rows):
        projected = [{name: row[name] for name in df.columns} for row in rows]
        return sorted(
            projected,
            key=lambda row: [
                (row[name] is not None, row[name]) for name in exact_columns
            ],
        )

    exact_columns = [name for name, dtype in df.dtypes if dtype != "double"]
    actual_rows = project_and_sort(collect_rows(df))
    expected_rows = project_and_sort(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            approx_columns = (
                name
                for name in expected_row
                if name not in exact_columns and expected_row[name] is not None
            )
            approx_values = {
                name: pytest.approx(expected_row[name], rel=1e-9)
                for name in approx_columns
            }
            assert actual_row == expected_row | approx_values
    assert len(actual_rows) == len(expected_rows)
