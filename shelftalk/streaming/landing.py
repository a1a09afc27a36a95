"""Incremental ingestion: load uploaded pages into a capture table and collect completed runs from it."""

import json
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelftalk import files
from shelftalk.collection.policy import STANDARD, CollectionPolicy
from shelftalk.sites import SITE_CODES
from shelftalk.sources.captures import CaptureTable, with_copy_ids
from shelftalk.sources.dataset import Dataset
from shelftalk.sources.landing import parse_lines
from shelftalk.streaming.job import StreamJob
from shelftalk.streaming.reviews import RunCollector
from shelftalk.workspace import Workspace

_RECEIPT_SCHEMA = "run_id bigint, flaw string, raw_line string, line_count bigint"


class CaptureLoader(StreamJob):
    """Loads JSON Lines files from a ``landing`` directory into a capture table, deduplicating captures.

    Captures are deduplicated against the table itself, so the job needs no per-capture state and drops duplicates
    however late they arrive. Upload each file under a name starting with ``_`` or ``.``, and rename it when complete.
    Gzip makes pages many times smaller; files ending in ``.gz`` are decompressed automatically.
    """

    def __init__(
        self, table: CaptureTable, landing: str, max_bytes_per_batch: int = 1 << 40
    ):
        super().__init__(table.spark, table.root)
        self.table = table
        self._landing = landing
        self._most_bytes = max_bytes_per_batch

    def uploads(self) -> DataFrame:
        """Return the stream of uploaded lines, parsed with the capture schema."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=self._most_bytes
        )
        # By default Spark skips files over a week older than the newest one, and a copied upload may have such an mtime.
        return parse_lines(reader.option("maxFileAge", "36500d").text(self._landing))

    def catch_up(self) -> None:
        """Load all files that have arrived since the last call from any process."""
        self.table.require_writable()
        self.start(self.uploads()).awaitTermination()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load)

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            files.read_text(self.spark, f"{self.folder}/progress/metadata")
        )["id"]
        if any(
            metadata["batch"] == [query_id, batch_id] for metadata in self.table.notes()
        ):
            return
        with Workspace(self.spark) as workspace:
            lines = with_copy_ids(batch, workspace)
            receipt_path = f"receipts/{uuid4().hex}"
            counts = lines.groupBy("run_id", "flaw", "raw_line").agg(
                F.count("*").alias("line_count")
            )
            counts.write.parquet(f"{self.folder}/{receipt_path}")
            self.table.add(
                lines.filter(F.isnull("flaw")),
                {"batch": [query_id, batch_id], "receipt": receipt_path},
            )

    def result(self) -> DataFrame:
        return self.table.read()

    def line_counts(self) -> DataFrame:
        """Return the ``line_count`` of valid lines received per ``run_id``, including duplicates."""
        return (
            self._receipts()
            .filter(F.isnull("flaw"))
            .groupBy("run_id")
            .agg(F.sum("line_count").alias("line_count"))
        )

    def quarantine(self) -> DataFrame:
        """Return each invalid ``raw_line`` with its rejection reason (``flaw``) and per-batch ``line_count``."""
        return self._receipts().filter(F.isnotnull("flaw")).drop("run_id")

    def _receipts(self) -> DataFrame:
        paths = (
            f"{self.folder}/{metadata['receipt']}" for metadata in self.table.notes()
        )
        return self.spark.read.schema(_RECEIPT_SCHEMA).parquet(*paths)


class LandingCollector(RunCollector):
    """Collects completed runs from a loader's capture table.

    A crawler emits a run's completion event after its last upload. Each batch of events first loads pending uploads,
    so all captures of its runs are present. Captures of other runs stay in the table until those runs complete.
    """

    def __init__(
        self,
        data: Dataset,
        loader: CaptureLoader,
        sites: Iterable[str] = SITE_CODES,
        policy: CollectionPolicy = STANDARD,
    ):
        super().__init__(data.using(captures=loader.table), sites, policy)
        self._loader = loader

    def _collect(self, runs: DataFrame, batch_id: int) -> None:
        self._loader.catch_up()
        super()._collect(runs, batch_id)
