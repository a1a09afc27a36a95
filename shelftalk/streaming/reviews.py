"""Streaming jobs that collect reviews, raise alerts and update ratings as new data arrives."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelftalk import files
from shelftalk.collection.ingest import ingest
from shelftalk.collection.pages import PageType, decode_pages
from shelftalk.collection.policy import STANDARD, CollectionPolicy
from shelftalk.collection.responses import is_response_candidate
from shelftalk.operators.joins import lookup_join
from shelftalk.records import LOW_STARS, filter_with_product, select_with_derived
from shelftalk.schemas import DATED_REVIEW_COLUMNS
from shelftalk.sites import ALL_SITES, SITE_CODES
from shelftalk.sites.base import REVIEWS
from shelftalk.sources.dataset import Dataset
from shelftalk.sources.ratings import RatingTables
from shelftalk.sources.store import ReviewStore
from shelftalk.streaming.job import StreamJob
from shelftalk.workspace import Workspace

_ATTEMPT_KEY = ["run_id", "attempt"]
_ALERTS_SCHEMA = "product_key string, buyer_name string, date string, comment string, capture_id bigint, stars int"


class RunCollector(StreamJob):
    """Ingests runs into a dataset's store as they complete, in ``run_id`` order within each feed.

    It streams runs rather than captures, because a run is published only after all its pages have arrived. The store's
    checkpoints carry the cutoffs between batches and make a retried batch a no-op. Each batch creates a
    commit, so small commits are compacted as they accumulate.
    """

    def __init__(
        self,
        data: Dataset,
        sites: Iterable[str] = SITE_CODES,
        policy: CollectionPolicy = STANDARD,
    ):
        super().__init__(data.spark, data.store.root)
        self._data = data
        self._sites = list(sites)
        self._policy = policy

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._collect)

    def _collect(self, runs: DataFrame, _batch_id: int) -> None:
        ingest(self._data.using(runs=runs.distinct()), self._sites, self._policy)
        self._data.store.merge_small_commits()

    def result(self) -> DataFrame:
        return select_with_derived(self._data.store.reviews(), *DATED_REVIEW_COLUMNS)


class LowStarAlerts(StreamJob):
    """Appends one alert per low-star hb review, the first time it appears on any page.

    hb review pages identify their product, so alerts do not have to wait for the listing or for the run to complete.
    """

    page_type = PageType(ALL_SITES["hb"], REVIEWS)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        page_type = self.page_type
        candidates = stream.filter(page_type.matches() & is_response_candidate())
        page_reviews = page_type.site.read_reviews(F.col(page_type.name)).reviews
        reviews = filter_with_product(
            decode_pages(candidates, [page_type]).select(
                "capture_id", "source", F.inline(page_reviews)
            )
        )
        alerts = (
            select_with_derived(
                reviews,
                "review_id",
                "product_key",
                "buyer_name",
                "date",
                "comment",
                "capture_id",
                "stars",
            )
            .filter(F.col("stars").isin(*LOW_STARS))
            .dropDuplicates(["review_id"])
            .drop("review_id")
        )
        return alerts.writeStream.format("parquet").option(
            "path", f"{self.folder}/alerts"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(_ALERTS_SCHEMA).parquet(
            *files.glob(self.spark, f"{self.folder}/alerts")
        )


class LiveRatings(StreamJob):
    """Incrementally updates product ratings from a store's ``stream_commits`` while collection is running.

    Reviews are written before they are committed, so the job streams the commits and reads each committed run's
    rows. When a run is replayed, the rows of its earlier attempts are retracted. No other directory is listed.
    """

    def __init__(self, store: ReviewStore, folder: str, buckets: int | None = None):
        super().__init__(store.spark, folder)
        self._store = store
        self._ratings = RatingTables(self.spark, folder, buckets)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        # Use foreachBatch: stateful queries run without AQE, so they could not split the skewed join of a very large run.
        return stream.writeStream.foreachBatch(self._merge)

    def _merge(self, batch: DataFrame, _batch_id: int) -> None:
        if not (attempts := [commit.attempt for commit in batch.collect()]):
            return
        is_marker = F.isnull("revision")
        new_markers = self._store.checkpoints(*attempts).filter(is_marker)
        history = (
            self._store.checkpoints()
            .filter(is_marker)
            .join(new_markers, "run_id", "left_semi")
        )
        is_latest_attempt = F.col("attempt") == F.max("attempt").over(
            Window.partitionBy("run_id")
        )
        with Workspace(self.spark) as workspace:
            markers = workspace.keep(
                history.select(_ATTEMPT_KEY)
                .distinct()
                .withColumn("is_last", is_latest_attempt),
                "marks",
            )
            self._ratings.merge(
                *map(
                    self._store.rows_marked,
                    (markers.filter("is_last"), markers.filter("NOT is_last")),
                )
            )

    def result(self) -> DataFrame:
        return self._ratings.read()


class RatingBackfill(LiveRatings):
    """Backfills the same ratings from a stream of stored review rows. All their checkpoints must already exist."""

    def _merge(self, batch: DataFrame, _batch_id: int) -> None:
        self._ratings.merge(
            lookup_join(batch, self._store.marks(), _ATTEMPT_KEY, "left_semi")
        )
