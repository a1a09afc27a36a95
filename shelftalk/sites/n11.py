"""Site adapter for n11: one HTML listing page, product pages with an ID, and HTML review pages with a page count."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftalk.functions.cells import value_if_present, fill_missing
from shelftalk.functions.dates import day_first_date
from shelftalk.functions.text import NON_SPACE, SPACE, concat_text, extract_full_match
from shelftalk.operators.html import ElementSelector, Layout, attribute, exists, text
from shelftalk.sites.base import (
    LISTING,
    PRODUCT_PAGE,
    REVIEWS,
    PageContent,
    ReviewPageRange,
    Site,
)

# HTML selectors for each page type. The star rating is encoded in the CSS classes of an empty element.
_STARS_PATH = (ElementSelector("div", "ratingCont"), ElementSelector("span"))
_TEXT_FIELDS = {
    "comment_title": text(ElementSelector("h5", "commentTitle")),
    "buyer_name": text(ElementSelector("span", "userName")),
    "date": text(ElementSelector("span", "commentDate")),
    "comment": text(ElementSelector("p")),
    "votes_like": text(ElementSelector("em")),
}
_LISTING_LAYOUT = Layout(
    {},
    record=ElementSelector("li", "column"),
    record_fields={
        "title": attribute("title", ElementSelector("a")),
        "href": attribute("href", ElementSelector("a")),
    },
)
_PRODUCT_LAYOUT = Layout(
    {
        "product_id": attribute(
            "value", ElementSelector("input", "productId", attribute="id")
        )
    }
)
_REVIEWS_LAYOUT = Layout(
    {"page_count": text(ElementSelector("span", "pageCount"))},
    record=ElementSelector("li", "comment"),
    record_fields={
        **_TEXT_FIELDS,
        "rating": attribute("class", *_STARS_PATH),
        "has_rating": exists(*_STARS_PATH),
    },
)


class N11(Site):
    """Adapter for n11. Reviews are unordered. A dated review is malformed if it lacks a valid date, buyer or rating."""

    code = "n11"
    formats = {
        LISTING: _LISTING_LAYOUT,
        PRODUCT_PAGE: _PRODUCT_LAYOUT,
        REVIEWS: _REVIEWS_LAYOUT,
    }
    inherited_cells = ("product_title", "product_url")
    first_review_page = 1
    newest_first = False
    star_labels = tuple(f"rating r{20 * stars}" for stars in range(1, 6))

    def read_listing(self, page: Column) -> PageContent:
        entries = F.transform(
            page["records"],
            lambda item, pos: self.entry(
                pos, link=item["href"], product_title=item["title"]
            ),
        )
        return PageContent(usable=F.lit(True), entries=entries)

    def read_product(self, page: Column) -> PageContent:
        return PageContent(
            usable=page["product_id"].isNotNull(), review_ref=page["product_id"]
        )

    def read_reviews(self, page: Column) -> PageContent:
        raw_page_count = F.when(
            self.declares_page_count(F.col("url")), page["page_count"]
        )
        page_count = extract_full_match(
            raw_page_count, f"{SPACE}*([0-9]+){SPACE}*"
        ).try_cast("int")
        is_usable = raw_page_count.isNull() | page_count.isNotNull()
        reviews = F.when(is_usable, F.transform(page["records"], self._record))
        return PageContent(usable=is_usable, reviews=reviews, page_count=page_count)

    def _record(self, item: Column) -> Column:
        is_complete = (
            self.review_date(item["date"]).isNotNull()
            & item["buyer_name"].isNotNull()
            & item["has_rating"]
        )
        css_classes = F.regexp_extract_all(item["rating"], F.lit(f"{NON_SPACE}+"), 0)
        return self.review(
            broken=item["date"].isNotNull() & ~is_complete,
            rating=value_if_present(item["has_rating"], F.array_join(css_classes, " ")),
            **{name: fill_missing(item[name]) for name in _TEXT_FIELDS},
        )

    def listing_page_url(self, page_no: Column) -> Column:
        return F.col("listing_url")

    def review_page_url(self, review_ref: Column, page_no: Column) -> Column:
        return concat_text(
            F.col("review_prefix"), "?page=", page_no, "&productId=", review_ref
        )

    def review_pages(self, lossless: bool) -> ReviewPageRange:
        """Always require page 1. If it has no page count, its reviews are extracted only in lossless mode."""
        pages_to_read = F.coalesce("page_count", F.lit(1 if lossless else 0))
        return ReviewPageRange(
            last=F.greatest(pages_to_read, F.lit(1)),
            read=F.col("page_no") <= pages_to_read,
        )

    def has_reviews(self) -> Column:
        return F.col("page_count").isNotNull()

    def declares_page_count(self, url: Column) -> Column:
        return url.contains("?page=1&productId=")

    def review_date(self, col: Column) -> Column:
        return day_first_date(col)
