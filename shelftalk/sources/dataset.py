"""The input tables of a crawl."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelftalk import schemas
from shelftalk.sources.captures import CaptureTable
from shelftalk.sources.store import ReviewStore
from shelftalk.workspace import generate_output_path

_SCHEMAS = {
    "sites": schemas.SITES_SCHEMA,
    "feeds": schemas.FEEDS_SCHEMA,
    "runs": schemas.RUNS_SCHEMA,
    "captures": schemas.CAPTURES_SCHEMA,
    "sheet_rows": schemas.SHEET_ROWS_SCHEMA,
    "pages": schemas.PAGES_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """A directory of Parquet tables named ``<table>.parquet``, each read with its declared schema.

    The review store is in the same directory unless ``store_dir`` is set. Captures may be a plain table or a
    :class:`CaptureTable`, which lets a job read only the files that contain its runs.
    """

    spark: SparkSession
    data_dir: str
    store_dir: str | None = None
    substitutes: Mapping[str, DataFrame | CaptureTable] = field(default_factory=dict)

    def using(self, **tables: DataFrame | CaptureTable) -> Self:
        """Return a copy of the dataset with the given tables overridden, e.g. by a catalog table or a micro-batch."""
        if unknown_tables := tables.keys() - _SCHEMAS.keys():
            raise ValueError(
                f"only {', '.join(_SCHEMAS)} can be substituted; got {sorted(unknown_tables)}"
            )
        return replace(self, substitutes={**self.substitutes, **tables})

    def path(self, table: str) -> str:
        """Return the path of a table in the data directory."""
        return f"{self.data_dir}/{table}.parquet"

    @property
    def store(self) -> ReviewStore:
        """The collected reviews and their checkpoints."""
        return ReviewStore(self.spark, self.store_dir or self.data_dir)

    @property
    def sites(self) -> DataFrame:
        """The host and review URL prefix of each marketplace."""
        return self._table("sites")

    @property
    def feeds(self) -> DataFrame:
        """The tracked listings."""
        return self._table("feeds")

    @property
    def runs(self) -> DataFrame:
        """The completed crawls of each feed."""
        return self._table("runs")

    @property
    def captures(self) -> DataFrame:
        """Every fetch attempt, with its status and body."""
        indexed_table = self.capture_table()
        return indexed_table.read() if indexed_table else self._table("captures")

    def captures_holding(self, runs: DataFrame) -> DataFrame:
        """Read the captures of the given runs, pruning files where possible. The result may include other runs."""
        indexed_table = self.capture_table()
        return indexed_table.holding(runs) if indexed_table else self._table("captures")

    def capture_table(self) -> CaptureTable | None:
        """Return the :class:`CaptureTable`, or None if the captures are not indexed."""
        if "captures" in self.substitutes:
            return (
                table
                if isinstance(table := self.substitutes["captures"], CaptureTable)
                else None
            )
        return (
            table
            if (table := CaptureTable(self.spark, self.path("captures"))).exists()
            else None
        )

    @property
    def sheet_rows(self) -> DataFrame:
        """The rows of the legacy spreadsheets that predate the store."""
        return self._table("sheet_rows")

    @property
    def pages(self) -> DataFrame:
        """Web pages from outside the marketplaces."""
        return self._table("pages")

    def _table(self, name: str) -> DataFrame:
        if name in self.substitutes:
            return self.substitutes[name]
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))


def open_with_writable_store(
    spark: SparkSession, data_dir: str, store_dir: str | None, *, inherit_reviews: bool
) -> Dataset:
    """Open a read-only data directory with a writable review store in a separate location.

    A new store inherits the directory's checkpoints, and its reviews if ``inherit_reviews`` is set, without copying
    either. An already initialized store is used as is.
    """
    dataset = Dataset(
        spark, data_dir, store_dir or generate_output_path(spark, "store")
    )
    if not dataset.store.is_started():
        dataset.store.continue_from(
            ReviewStore(spark, data_dir), with_reviews=inherit_reviews
        )
    return dataset
