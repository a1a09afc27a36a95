"""Parse captured pages from all sites into a common schema.

Response bodies make up nearly all of the data, so they are parsed in a single scan and never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.collection.rejects import review_validation_errors
from shelftalk.collection.responses import body, first_answers, is_response_candidate
from shelftalk.functions.branches import case_when
from shelftalk.operators.partitions import spread
from shelftalk.sites.base import PageContent, Site
from shelftalk.sources.captures import filter_captures_by_runs

_CAPTURE_KEYS = ["run_id", "source", "kind", "url", "capture_id"]
# Data types of the page fields that some sites never populate.
_OPTIONAL_FIELDS = {
    "review_ref": "string",
    "page_count": "int",
    "has_next": "boolean",
    "page_size": "int",
    "entry_total": "int",
}


@dataclass(frozen=True)
class PageType:
    """A kind of page on a specific site."""

    site: Site
    kind: str

    @property
    def name(self) -> str:
        """The name of the :func:`decode_pages` output column for this page type."""
        return f"{self.site.code}_{self.kind}"

    def matches(self) -> Column:
        """Return a predicate matching captures of this page type."""
        return F.expr(f"source = '{self.site.code}' AND kind = '{self.kind}'")


def select_response_candidates(
    captures: DataFrame, page_types: Sequence[PageType]
) -> DataFrame:
    """Filter captures to the response candidates of the given page types, distributed across all cores."""
    matches_page_type = reduce(or_, (page_type.matches() for page_type in page_types))
    return spread(
        captures.filter(matches_page_type & is_response_candidate()), "capture_id"
    )


def decode_pages(candidates: DataFrame, page_types: Sequence[PageType]) -> DataFrame:
    """Replace ``body`` with one column per page type, holding the decoded page for rows of that type."""
    body_col = body()
    decoded_cols = (
        page.site.decode(page.kind, F.when(page.matches(), body_col)).alias(page.name)
        for page in page_types
    )
    return candidates.select("*", *decoded_cols).drop("body")


def parse_pages(
    captures: DataFrame, runs: DataFrame, sites: Sequence[Site]
) -> DataFrame:
    """Return one row per response candidate of the given runs, with its body parsed into ``PageContent`` fields."""
    page_types = [PageType(site, kind) for site in sites for kind in site.formats]
    decoded = decode_pages(
        filter_captures_by_runs(select_response_candidates(captures, page_types), runs),
        page_types,
    )
    contents = [
        (page.matches(), page.site.read(page.kind, F.col(page.name))._asdict())
        for page in page_types
    ]

    def build_column(name: str) -> Column:
        cases = [
            (condition, content[name])
            for condition, content in contents
            if content[name] is not None
        ]
        return case_when(cases) if cases else F.lit(None).cast(_OPTIONAL_FIELDS[name])

    return decoded.select(
        *_CAPTURE_KEYS,
        *(build_column(name).alias(name) for name in PageContent._fields),
    )


def with_validation_errors(pages: DataFrame) -> DataFrame:
    """Add a ``flaws`` column of review validation errors, unless it is already present."""
    return (
        pages
        if "flaws" in pages.columns
        else pages.withColumn("flaws", review_validation_errors(F.col("reviews")))
    )


def index_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return one response per run and URL, replacing ``reviews`` with their ``flaws`` to keep the index small."""
    return first_answers(with_validation_errors(parsed_pages).drop("reviews"))
