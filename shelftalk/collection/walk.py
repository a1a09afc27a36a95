"""Traverse runs from their listings to their review pages by joining URLs to the parsed responses.

Each step takes the previous step's output and ``pages``, the response index. A step processes all runs of all sites
together and never loads a whole run or product into one task. Required pages stay in the result even if their
response is missing or unusable, which is indicated by a null ``capture_id`` or a false ``usable``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.functions.text import concat_text
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ordering import with_prefix_sum
from shelftalk.operators.paging import find_pagination_ends, explode_range
from shelftalk.operators.partitions import union_all
from shelftalk.schemas import PAGE_KEY, REVIEW_PAGE_KEY, VARIANT_KEY
from shelftalk.sites import per_site
from shelftalk.sites.base import (
    ENTRY_RECORD_COLUMNS,
    LISTING,
    PRODUCT_PAGE,
    REVIEWS,
    Site,
)

RUN_METADATA_COLUMNS = ["feed_id", "source", "run_date"]  # passed through every step
_LISTING_PAGES_PER_BLOCK = 1024


def listing_block_id() -> Column:
    """Bucket a run's listing pages into blocks that each fit in one task, regardless of listing length."""
    return F.floor(F.col("listing_page") / _LISTING_PAGES_PER_BLOCK)


def listing_pages(
    runs: DataFrame, pages: DataFrame, sites: Sequence[Site]
) -> DataFrame:
    """Return one row per listing page that a run requires, with the ``entries`` of its response."""

    def build_url(page_number: Column) -> Column:
        return per_site(lambda site: site.listing_page_url(page_number), sites)

    first_page = F.lit(1)
    last_page = per_site(
        lambda site: site.last_listing_page(F.col("page_count")), sites
    )
    page_counts = _get_page_counts(
        pages,
        LISTING,
        sites,
        "entry_total",
        F.col("page_size").alias("first_page_size"),
    )
    with_counts = lookup_join(
        runs.withColumn("first_url", build_url(first_page)),
        page_counts,
        ["run_id", "first_url"],
        "left",
    )
    required_pages = explode_range(
        with_counts.drop("first_url"),
        "listing_page",
        first_page,
        last_page,
        keys=["run_id"],
    )
    with_responses = _join_responses(
        required_pages,
        build_url(F.col("listing_page")),
        pages,
        LISTING,
        "entries",
        "page_size",
    )
    return with_responses.drop("page_count", "listing_url")


def products(listing: DataFrame, pages: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Return one row per variant of each listing entry, with the columns needed to locate its reviews.

    These are ``review_ref`` and, if the site provides it, the ``page_count`` of its reviews. On sites with
    product pages, ``url``, ``capture_id`` and ``usable`` describe that page; elsewhere ``url`` is null.
    """
    if any(site.pads_listings for site in sites):
        listing = _trim_listing_padding(listing)
    link = F.col("link")
    review_ref = F.col("review_ref")
    passthrough_columns = [
        "run_id",
        *RUN_METADATA_COLUMNS,
        "host",
        "review_prefix",
        "listing_page",
    ]
    entries = listing.select(
        *passthrough_columns, F.col("url").alias("listed_at"), F.inline("entries")
    )
    entries = entries.withColumn(
        "product_url", per_site(lambda site: site.product_url(link), sites)
    )

    has_product_page = per_site(lambda site: PRODUCT_PAGE in site.formats, sites)
    ref_from_link = per_site(lambda site: site.review_ref(link), sites)
    first_url = per_site(
        lambda site: site.review_page_url(review_ref, F.lit(site.first_review_page)),
        sites,
    )
    with_refs = (
        _join_responses(
            entries,
            F.when(has_product_page, F.col("product_url")),
            pages,
            PRODUCT_PAGE,
            "review_ref",
        )
        .withColumn(
            "review_ref", F.when(has_product_page, review_ref).otherwise(ref_from_link)
        )
        .withColumn("first_url", first_url)
    )
    with_counts = lookup_join(
        with_refs,
        _get_page_counts(pages, REVIEWS, sites),
        ["run_id", "first_url"],
        "left",
    )
    return with_counts.drop("host", "first_url")


def review_pages(
    variants: DataFrame, pages: DataFrame, sites: Sequence[Site], lossless: bool
) -> DataFrame:
    """Return one row per review page that a listed variant requires; ``is_read`` flags the pages to ingest."""
    plans = {site: site.review_pages(lossless) for site in sites}
    required_pages = explode_range(
        variants.dropna(subset="review_ref").drop("capture_id", "usable"),
        "page_no",
        per_site(lambda site: site.first_review_page, sites),
        per_site(lambda site: plans[site].last, sites),
        keys=VARIANT_KEY,
    ).filter(per_site(lambda site: plans[site].needed, sites))
    url = per_site(
        lambda site: site.review_page_url(F.col("review_ref"), F.col("page_no")), sites
    )
    is_read = F.col("usable") & per_site(lambda site: plans[site].read, sites)
    response_columns = ["url", "capture_id", "usable", "parse_id", "flaws"]
    return _join_responses(
        required_pages, url, pages, REVIEWS, "parse_id", "flaws"
    ).select(
        *REVIEW_PAGE_KEY,
        *RUN_METADATA_COLUMNS,
        *response_columns,
        is_read.alias("is_read"),
        *ENTRY_RECORD_COLUMNS,
    )


def _join_responses(
    df: DataFrame, url: Column, pages: DataFrame, kind: str, *fields: str
) -> DataFrame:
    responses = pages.filter(F.col("kind") == kind).select(
        *PAGE_KEY, "capture_id", "usable", *fields
    )
    joined = lookup_join(df.withColumn("url", url), responses, PAGE_KEY, "left")
    return joined.fillna(False, "usable")


def _get_page_counts(
    pages: DataFrame, kind: str, sites: Sequence[Site], *extra_columns: Column | str
) -> DataFrame:
    """Return each paginated series' ``page_count``, keyed by ``first_url``, with that page's ``extra_columns``."""
    pages_of_kind = pages.filter(F.col("kind") == kind)
    with_counts = pages_of_kind.filter(F.isnotnull("page_count"))
    return union_all(
        [
            with_counts.select(
                "run_id", F.col("url").alias("first_url"), "page_count", *extra_columns
            ),
            *(
                _follow_next_links(pages_of_kind, kind, site)
                for site in sites
                if kind in site.linked_series
            ),
        ]
    )


def _follow_next_links(pages: DataFrame, kind: str, site: Site) -> DataFrame:
    """Count pages by following "next" links. A listing ends before a missing page; a review series includes it."""
    page_param = site.linked_series[kind]
    url_pattern = rf"(?s)\A(.*\Q{page_param}\E)([1-9][0-9]{{0,8}})\z"
    numbered_pages = pages.filter(
        (F.col("source") == site.code) & F.col("url").rlike(url_pattern)
    ).withColumn("first_url", concat_text(F.regexp_extract("url", url_pattern, 1), "1"))
    page_number = F.regexp_extract("url", url_pattern, 2).try_cast("int")
    last_page = F.col("end_number")
    if kind == LISTING:
        last_page = F.when(F.col("end_found"), last_page).otherwise(last_page - 1)
    pagination_ends = find_pagination_ends(
        numbered_pages, ["run_id", "first_url"], page_number, F.col("has_next")
    )
    return pagination_ends.select("run_id", "first_url", last_page.alias("page_count"))


def _trim_listing_padding(listing: DataFrame) -> DataFrame:
    """For listings that declare a total, truncate each page's entries to its page size and the remaining total.

    An unusable page is assumed to be the same size as the first page.
    """
    has_total = F.isnotnull("entry_total")
    page_size = F.coalesce("page_size", "first_page_size")
    with_offsets = with_prefix_sum(
        listing.filter(has_total),
        "entries_before",
        page_size,
        keys=["run_id"],
        block=listing_block_id(),
        order=["listing_page"],
    )
    max_entries = F.least(page_size, F.col("entry_total") - F.col("entries_before"))
    trimmed = with_offsets.withColumn(
        "entries", F.filter("entries", lambda entry: entry["product_pos"] < max_entries)
    )
    return trimmed.drop("entries_before").unionByName(listing.filter(~has_total))
