"""Reconstruct the listings, products and reviews of a set of runs from their captures."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk.collection import walk
from shelftalk.collection.pages import index_pages, parse_pages, with_validation_errors
from shelftalk.collection.policy import STANDARD, CollectionPolicy
from shelftalk.collection.rejects import find_rejects
from shelftalk.collection.runs import previous_runs_window, pending_runs
from shelftalk.functions.dates import age_on
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.partitions import get_task_slots
from shelftalk.schemas import LINEAGE_KEY, RECORD_COLUMNS
from shelftalk.settings import override_conf_if_unset
from shelftalk.sites import SITE_CODES, per_site, resolve_sites
from shelftalk.sites.base import ENTRY_RECORD_COLUMNS, REVIEWS
from shelftalk.sources.captures import MAX_BROADCAST_RUNS
from shelftalk.sources.dataset import Dataset
from shelftalk.workspace import Workspace

# Spark targets one split per core but often creates a few extra, leaving most cores idle in the last wave of tasks.
_LEAST_SPLITS = "spark.sql.files.minPartitionNum"
_SPLITS_PER_CORE = 8
# Sorting a table by run clusters a site's large pages, which would otherwise fill 64 MiB Arrow batches.
_BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTES_PER_BATCH = 2 << 20


class Catalog:
    """The listings and products captured by a dataset's pending runs on the selected sites.

    Each table is computed on first access and materialized in the workspace to avoid recomputation.
    Pass ``runs``, each with its starting ``cutoff``, to process those instead of the pending runs.
    """

    def __init__(
        self,
        data: Dataset,
        sites: Iterable[str] = SITE_CODES,
        workspace: Workspace | None = None,
        runs: DataFrame | None = None,
    ):
        self._data = data
        self._runs = (
            pending_runs(data.runs, data.store.checkpoints()) if runs is None else runs
        )
        self._sites = resolve_sites(sites)
        self._keep = (workspace or Workspace(data.spark)).keep

    @cached_property
    def runs(self) -> DataFrame:
        """The runs, with their feed's ``cutoff`` and URL components."""
        selected_runs = self._runs.filter(
            F.col("source").isin([site.code for site in self._sites])
        )
        feeds = self._data.feeds.join(
            F.broadcast(self._data.sites), "source"
        )  # Safe to broadcast: one row per site
        return self._keep(feeds.join(selected_runs, ["feed_id", "source"]), "runs")

    @cached_property
    def pages(self) -> DataFrame:
        """The response index. Review pages are parsed only if they declare a page count."""
        has_page_count = per_site(
            lambda site: site.declares_page_count(F.col("url")), self._sites
        )
        captures = self._data.captures_holding(self.runs).filter(
            (F.col("kind") != REVIEWS) | has_page_count
        )
        return self._keep_parsed(
            index_pages(parse_pages(captures, self.runs, self._sites)), "pages"
        )

    @cached_property
    def listing_pages(self) -> DataFrame:
        """The listing pages required by each run, joined with their responses."""
        return self._keep(
            walk.listing_pages(self.runs, self.pages, self._sites), "listing-pages"
        )

    @cached_property
    def products(self) -> DataFrame:
        """The product variants of all listing entries, with the references needed to locate their reviews."""
        return self._keep(
            walk.products(self.listing_pages, self.pages, self._sites), "products"
        )

    def _keep_parsed(self, parsed_pages: DataFrame, name: str) -> DataFrame:
        spark = parsed_pages.sparkSession
        min_splits = _SPLITS_PER_CORE * get_task_slots(parsed_pages)
        with override_conf_if_unset(
            spark, _LEAST_SPLITS, min_splits
        ), override_conf_if_unset(spark, _BATCH_SIZE, _BYTES_PER_BATCH):
            return self._keep(parsed_pages, name)


class Crawl(Catalog):
    """A catalog extended with review pages and their reviews.

    The traversal joins only URLs and counts. Review text is written once, after parsing, and joined once, at the end.
    """

    def __init__(
        self,
        data: Dataset,
        sites: Iterable[str] = SITE_CODES,
        workspace: Workspace | None = None,
        runs: DataFrame | None = None,
    ):
        super().__init__(data, sites, workspace, runs)
        self._rejects: dict[bool, DataFrame] = {}
        self._review_pages: dict[bool, DataFrame] = {}
        self._outcomes: dict[CollectionPolicy, DataFrame] = {}

    @cached_property
    def _parsed(self) -> DataFrame:
        # Duplicate captures share a capture_id, so assign each materialized row a surrogate key.
        return self._keep_parsed(
            self._parse().withColumn("parse_id", F.monotonically_increasing_id()),
            "parsed",
        )

    def _parse(self) -> DataFrame:
        return parse_pages(
            self._data.captures_holding(self.runs), self.runs, self._sites
        )

    @cached_property
    def pages(self) -> DataFrame:
        """The index of all responses."""
        return self._keep(index_pages(self._parsed), "pages")

    def review_pages(self, policy: CollectionPolicy = STANDARD) -> DataFrame:
        """Return the review pages required for each listed variant under the policy, joined with their responses."""
        if policy.lossless not in self._review_pages:
            required_pages = walk.review_pages(
                self.products, self.pages, self._sites, policy.lossless
            )
            self._review_pages[policy.lossless] = self._keep(
                required_pages, "review-pages"
            )
        return self._review_pages[policy.lossless]

    def rejects(self, policy: CollectionPolicy = STANDARD) -> DataFrame:
        """Return the pages, listing entries and reviews rejected under the policy."""
        if policy.lossless not in self._rejects:
            rejects_df = find_rejects(
                self.listing_pages, self.products, self.review_pages(policy)
            )
            self._rejects[policy.lossless] = self._keep(rejects_df, "rejects")
        return self._rejects[policy.lossless]

    def outcomes(self, policy: CollectionPolicy = STANDARD) -> DataFrame:
        """Return each run's ``succeeds`` flag, starting ``cutoff`` and ``next_cutoff`` under the policy."""
        if policy not in self._outcomes:
            self._outcomes[policy] = self._keep(
                policy.settle(self.runs, self.rejects(policy)), "outcomes"
            )
        return self._outcomes[policy]

    def reviews(self, policy: CollectionPolicy = STANDARD) -> DataFrame:
        """Return all valid reviews on the pages the policy reads, including old ones and those of failed runs."""
        return _explode_valid_reviews(
            _join_parsed_reviews(self.review_pages(policy), self._parsed)
        )

    def new_reviews(self, policy: CollectionPolicy = STANDARD) -> DataFrame:
        """Return the new reviews of the runs that succeed under the policy."""
        return self.reviews_after(self.outcomes(policy).filter("succeeds"), policy)

    def reviews_after(
        self, runs: DataFrame, policy: CollectionPolicy = STANDARD
    ) -> DataFrame:
        """Return the reviews of ``runs`` that are new under the policy, given each run's ``cutoff``."""
        required_pages = lookup_join(
            self.review_pages(policy), runs.select("run_id", "cutoff"), ["run_id"]
        )
        pages = _join_parsed_reviews(
            required_pages, _trim_old_reviews(self._parsed, runs)
        )
        sliced_pages = pages.withColumn(
            "reviews", F.slice("reviews", 1, policy.reviews_to_read())
        )
        return (
            _explode_valid_reviews(sliced_pages, "cutoff")
            .filter(policy.is_new())
            .drop("cutoff")
        )


class IncrementalCrawl(Crawl):
    """A crawl for ingestion that parses and validates every review, but prunes those too old for any policy.

    :meth:`reviews_after` is only valid for the cutoffs from this crawl's own :meth:`outcomes`.
    """

    def reviews(self, policy: CollectionPolicy = STANDARD) -> DataFrame:
        raise NotImplementedError(
            "old reviews are not kept here; use a Crawl to read them"
        )

    def _parse(self) -> DataFrame:
        # A run starts from its feed's cutoff or from an earlier run's date, which may precede that cutoff.
        min_cutoff = F.least("cutoff", F.min("run_date").over(previous_runs_window()))
        return _trim_old_reviews(
            with_validation_errors(super()._parse()),
            self.runs.withColumn("cutoff", min_cutoff),
        )


def _trim_old_reviews(parsed_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Truncate each page's ``reviews`` after the last one newer than its run's ``cutoff``; null if none is newer.

    Most reviews on a page are old, so this reduces data movement. If there are too many runs to broadcast, the join
    would itself need a shuffle, so the pages are returned unchanged.
    """
    if runs.count() > MAX_BROADCAST_RUNS:
        return parsed_pages
    cutoffs = runs.groupBy("run_id").agg(F.min("cutoff").alias("cutoff"))
    last_new_pos = F.array_max(
        F.transform(
            "reviews.review_date",
            lambda day, pos: F.when(day > F.col("cutoff"), pos + 1),
        )
    )
    trimmed = parsed_pages.join(F.broadcast(cutoffs), "run_id").withColumn(
        "reviews", F.slice("reviews", 1, last_new_pos)
    )
    return trimmed.drop("cutoff")


def _join_parsed_reviews(review_pages: DataFrame, parsed_pages: DataFrame) -> DataFrame:
    parsed_reviews = parsed_pages.filter(F.isnotnull("reviews")).select(
        "parse_id", "reviews"
    )
    # Hint a sort-merge join: review text compresses so well that its file size would wrongly trigger a broadcast.
    return lookup_join(
        review_pages.filter("is_read"), parsed_reviews.hint("merge"), ["parse_id"]
    )


def _explode_valid_reviews(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode pages into one row per valid review, enriched with fields from its listing entry and run."""
    columns = {name: F.col(f"review.{name}") for name in RECORD_COLUMNS}
    columns |= {
        name: F.coalesce(columns[name], name).alias(name)
        for name in ENTRY_RECORD_COLUMNS
    }
    age = age_on(F.col("run_date"), F.col("review.born")).cast("string")
    columns["buyer_age"] = F.coalesce(age, columns["buyer_age"]).alias("buyer_age")
    return (
        pages.select("*", F.posexplode_outer("reviews").alias("pos", "review"))
        .filter(~F.col("review.broken"))
        .select(
            *LINEAGE_KEY,
            *walk.RUN_METADATA_COLUMNS,
            "url",
            "review.review_date",
            *columns.values(),
            *passthrough_cols,
        )
    )
