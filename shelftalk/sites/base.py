"""Base interface for marketplace adapters.

A site defines three things as column expressions: how to parse its pages, which URLs a run must visit,
and how to parse its review fields. The joins that follow those URLs are shared by all sites.
"""

from abc import ABC, abstractmethod
from typing import ClassVar, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftalk.functions.cells import NOT_COLLECTED, whole_number
from shelftalk.functions.dates import iso_date
from shelftalk.functions.payloads import parse_json_object
from shelftalk.operators.html import Layout, parse_html
from shelftalk.schemas import RECORD_COLUMNS

LISTING = "listing"
PRODUCT_PAGE = "product"
REVIEWS = "reviews"

# Record columns that reviews can inherit from a listing entry, and the types of an entry's optional fields.
ENTRY_RECORD_COLUMNS = ["product_title", "product_url", "color", "total_rating"]
_ENTRY_FIELD_TYPES = {
    "link": "string",
    "product_title": "string",
    "color": "string",
    "total_rating": "string",
    "review_count": "int",
}


class PageContent(NamedTuple):
    """Content of a parsed page, normalized across sites. Each page type populates only some fields."""

    usable: Column
    entries: Column | None = None  # array of Site.entry
    reviews: Column | None = None  # array of Site.review
    review_ref: Column | None = (
        None  # reference from a product page, used to build its review page URLs
    )
    page_count: Column | None = None  # total number of pages, as reported by the page
    has_next: Column | None = None  # for next-link pagination
    page_size: Column | None = (
        None  # for listings that report how many of their entries are actual results
    )
    entry_total: Column | None = None


class ReviewPageRange(NamedTuple):
    """A product's review pages, from the site's first page to ``last``, filtered by ``needed``.

    A needed page must be usable; its reviews are extracted only if ``read`` is also true.
    """

    last: Column
    needed: Column | bool = True
    read: Column | bool = True


class Site(ABC):
    """A marketplace adapter. URL methods may use the run's ``listing_url``, ``host`` and ``review_prefix`` columns."""

    code: ClassVar[str]
    # DDL schema (for JSON) or layout (for HTML) of each page type.
    formats: ClassVar[dict[str, str | Layout]]
    # For each map field in those schemas, the DDL schema of the keys that are read from it.
    map_formats: ClassVar[dict[str, str]] = {}
    # Record columns that this site's reviews inherit from their listing entry.
    inherited_cells: ClassVar[tuple[str, ...]] = ()
    first_review_page: ClassVar[int]
    # For each page type paginated by ``has_next`` instead of a count, the page number parameter that ends its URL.
    linked_series: ClassVar[dict[str, str]] = {}
    # Whether listings are padded with ads beyond their reported ``page_size`` and ``entry_total``.
    pads_listings: ClassVar[bool] = False
    # Whether reviews are sorted newest first, so that standard collection stops at the first old one.
    newest_first: ClassVar[bool] = True
    # Whether review pages report errors in the body, in which case any HTTP status counts as a response.
    reviews_carry_status: ClassVar[bool] = False
    # Raw ``rating`` values for one to five stars.
    star_labels: ClassVar[tuple[str, ...]] = ("1", "2", "3", "4", "5")

    # Page parsing

    def decode(self, page_type: str, body: Column) -> Column:
        """Parse the body into a site-specific struct; null for a null body or malformed JSON."""
        page_format = self.formats[page_type]
        return (
            parse_html(body, page_format)
            if isinstance(page_format, Layout)
            else parse_json_object(body, page_format)
        )

    def read(self, page_type: str, page: Column) -> PageContent:
        """Normalize a parsed page into ``PageContent``. Implementations may use the capture's ``url`` column."""
        return {
            LISTING: self.read_listing,
            PRODUCT_PAGE: self.read_product,
            REVIEWS: self.read_reviews,
        }[page_type](page)

    @abstractmethod
    def read_listing(self, page: Column) -> PageContent:
        """Extract the content of a listing page."""

    def read_product(self, page: Column) -> PageContent:
        """Extract the content of a product page, for sites whose ``formats`` define one."""
        raise NotImplementedError(f"{self.code} has no product pages")

    @abstractmethod
    def read_reviews(self, page: Column) -> PageContent:
        """Extract the content of a review page."""

    @staticmethod
    def entry(
        product_pos: Column, variant_pos: Column | int = 0, **fields: Column
    ) -> Column:
        """Build a listing entry struct in the common schema; ``link`` is the reference to the product."""
        return F.struct(
            product_pos.alias("product_pos"),
            F.lit(variant_pos).alias("variant_pos"),
            *(
                F.lit(fields.get(name)).cast(data_type).alias(name)
                for name, data_type in _ENTRY_FIELD_TYPES.items()
            ),
        )

    def review(
        self,
        *,
        broken: Column | bool = False,
        born: Column | None = None,
        **cells: Column,
    ) -> Column:
        """Build a review struct in the common schema. Fields neither passed nor inherited are set to ``NOT_COLLECTED``.

        ``born`` is the buyer's birth year. If known, it is later combined with the run date to derive ``buyer_age``.
        """
        record = dict.fromkeys(RECORD_COLUMNS, F.lit(NOT_COLLECTED))
        record |= (
            dict.fromkeys(self.inherited_cells, F.lit(None).cast("string")) | cells
        )
        return F.struct(
            F.lit(broken).alias("broken"),
            F.lit(born).cast("int").alias("born"),
            self.review_date(cells["date"]).alias("review_date"),
            *(col.alias(name) for name, col in record.items()),
        )

    # URLs and pagination

    @abstractmethod
    def listing_page_url(self, page_no: Column) -> Column:
        """Build the URL of a listing page. Page numbers start at 1."""

    def last_listing_page(self, page_count: Column) -> Column:
        """Return the number of the last listing page that a run requires."""
        return F.greatest(page_count, F.lit(1))

    def product_url(self, link: Column) -> Column:
        """Build the absolute product URL from an entry's link."""
        return link

    def review_ref(self, link: Column) -> Column:
        """Extract the review URL reference from an entry's link, for sites without product pages; null if invalid."""
        return link

    @abstractmethod
    def review_page_url(self, review_ref: Column, page_no: Column) -> Column:
        """Build the URL of one of a product's review pages."""

    @abstractmethod
    def review_pages(self, lossless: bool) -> ReviewPageRange:
        """Return a product's review page range, in terms of ``page_no`` and its ``review_count`` or ``page_count``."""

    @abstractmethod
    def has_reviews(self) -> Column:
        """Return whether a product's ``review_count``, ``review_ref`` or ``page_count`` indicates it has reviews."""

    def declares_page_count(self, url: Column) -> Column:
        """Return whether the review page at this URL is the one that reports the product's ``page_count``."""
        return F.lit(False)

    # Field parsing. Values that do not match the site's format parse to null.

    def review_date(self, col: Column) -> Column:
        """Parse the date on which the review was written."""
        return iso_date(col)

    def stars(self, col: Column) -> Column:
        """Parse the rating as an integer from 1 to 5."""
        return F.nullifzero(F.array_position(F.lit(list(self.star_labels)), col)).cast(
            "int"
        )

    def likes(self, col: Column) -> Column:
        """Parse the number of helpful votes."""
        return whole_number(col)

    def verified(self, col: Column) -> Column:
        """Parse the verified purchase flag."""
        return F.when(col.isin("true", "false"), col == "true")

    def site_rating(self, col: Column) -> Column:
        """Parse the overall product rating displayed by the site."""
        return F.lit(None).cast("decimal(3,2)")
