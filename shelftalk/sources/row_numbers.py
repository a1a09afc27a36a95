"""Stable per-site row numbers for reviews, as if each site had a single append-only spreadsheet."""

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ordering import with_row_numbers
from shelftalk.schemas import LINEAGE_KEY, LINEAGE_SCHEMA
from shelftalk.sources.commit_log import CommitLog
from shelftalk.sources.sheets import is_imported
from shelftalk.sources.store import ReviewStore
from shelftalk.sources.tables import publish
from shelftalk.workspace import scratch_scope

SHEET = "sheet"
STORED = "stored"
COLLECTED = "collected"
_ROW_NUMBERS_SCHEMA = (
    f"source string, site_row_no bigint, origin string, {LINEAGE_SCHEMA}"
)


class SiteRowNumbers:
    """Row numbers for the reviews of an initialized store, persisted under ``<store>/row_numbers``.

    Run ids are monotonic only within a feed, so a site's order cannot be derived later and must be persisted. Each
    number is permanently assigned to a lineage key. If a replay removes that review, its number is not reused.
    """

    def __init__(self, store: ReviewStore):
        self._store = store
        self._folder = f"{store.root}/row_numbers"
        self._log = CommitLog(store.spark, self._folder)

    def read(self) -> DataFrame:
        """Return the ``source``, 1-based ``site_row_no``, ``origin`` and lineage of each numbered review.

        The origin is *sheet* for imported reviews, *stored* for other reviews present at the initial numbering, and
        *collected* for those added later.
        """
        folders = (f"{self._folder}/{entry['folder']}" for entry in self._log.entries())
        return self._store.spark.read.schema(_ROW_NUMBERS_SCHEMA).parquet(*folders)

    def extend(self) -> None:
        """Assign each site's next numbers to unnumbered reviews: imports by sheet and row, then the rest by lineage.

        Only commits made since the last call are read. The new numbers are committed atomically.
        """
        entries = self._log.entries()
        attempts = self._store.attempts()
        if not attempts:
            raise ValueError(
                f"{self._store.root} has no commits; collect into it, or continue its tables in a store"
            )
        num_processed, totals = (
            (entries[-1]["covers"], entries[-1]["totals"]) if entries else (0, {})
        )
        if num_processed == len(attempts):
            return
        offsets = F.map_from_arrays(
            F.lit(list(totals)).cast("array<string>"), F.lit(list(totals.values()))
        )
        offset = F.zeroifnull(F.try_element_at(offsets, "source").cast("long"))
        origin = F.when(is_imported(), SHEET).otherwise(
            COLLECTED if entries else STORED
        )
        folder = uuid4().hex
        with scratch_scope(self._store.spark):
            # Ordering by lineage puts imported reviews first, sorted by sheet and row.
            unnumbered = self._unnumbered(
                attempts[:num_processed], attempts[num_processed:]
            )
            ranked = with_row_numbers(
                unnumbered, "place", keys=["source"], order=LINEAGE_KEY
            )
            numbered = ranked.withColumns(
                {"site_row_no": offset + F.col("place"), "origin": origin}
            ).drop("place")
            written = publish(numbered, "row-numbers", f"{self._folder}/{folder}")
        totals |= dict(
            written.groupBy("source").max("site_row_no").collect()
        )  # one row per site
        self._log.append(
            {"folder": folder, "covers": len(attempts), "totals": totals}, len(entries)
        )

    def _unnumbered(self, processed: list[int], pending: list[int]) -> DataFrame:
        """Return the pending attempts' unnumbered reviews. Existing numbers are read only for replayed runs."""
        reviews = self._store.reviews(*pending).select("source", *LINEAGE_KEY)
        if not processed:
            return reviews
        old, new = (
            self._store.checkpoints(*ids).filter(F.isnull("revision"))
            for ids in (processed, pending)
        )
        replayed = old.select("run_id").intersect(new.select("run_id"))
        if replayed.isEmpty():
            return reviews
        return reviews.join(
            lookup_join(self.read(), replayed, ["run_id"], "left_semi"),
            LINEAGE_KEY,
            "left_anti",
        )
