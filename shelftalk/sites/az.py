"""Site adapter for az: HTML listing, product and review pages with next-link pagination."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftalk.functions.cells import value_if_present, fill_missing
from shelftalk.functions.dates import turkish_date
from shelftalk.functions.text import concat_text, extract_full_match
from shelftalk.operators.html import ElementSelector, Layout, attribute, exists, text
from shelftalk.sites.base import (
    LISTING,
    PRODUCT_PAGE,
    REVIEWS,
    PageContent,
    ReviewPageRange,
    Site,
)

_VARIANT_LABEL = "Renk: "  # the variant text starts with a label of this length
_VERIFIED_BADGE = "Onaylı alışveriş"
_HELPFUL_VOTES_PATTERN = (
    r"(Bir|[0-9]{1,9}|[0-9]{1,3}(?:\.[0-9]{3}){1,2}) kişi faydalı buldu"
)

# HTML selectors for each page type.
_LISTING_LAYOUT = Layout(
    {
        "is_last": exists(
            ElementSelector(
                "span", "s-pagination-item s-pagination-next s-pagination-disabled"
            )
        )
    },
    record=ElementSelector(
        "a",
        "a-link-normal s-underline-text s-underline-link-text s-link-style a-text-normal",
    ),
    record_fields={"href": attribute("href")},
)
_PRODUCT_LAYOUT = Layout(
    {
        "review_link": attribute(
            "href", ElementSelector("a", "a-link-emphasis a-text-bold")
        )
    }
)
_REVIEWS_LAYOUT = Layout(
    {
        "product_title": text(
            ElementSelector("a", "product-link", attribute="data-hook")
        ),
        "total_rating": text(ElementSelector("span", "a-size-medium a-color-base")),
        "has_bar": exists(
            ElementSelector("div", "cm_cr-pagination_bar", attribute="id")
        ),
        "is_last": exists(ElementSelector("li", "a-disabled a-last")),
    },
    record=ElementSelector("div", "a-section celwidget"),
    record_fields={
        "comment_title": text(
            ElementSelector(
                "a",
                "a-size-base a-link-normal review-title a-color-base review-title-content a-text-bold",
            ),
            ElementSelector("span"),
        ),
        "buyer_name": text(ElementSelector("span", "a-profile-name")),
        "date": text(ElementSelector("span", "review-date", attribute="data-hook")),
        "comment": text(
            ElementSelector("span", "a-size-base review-text review-text-content"),
            ElementSelector("span"),
        ),
        "votes_like": text(
            ElementSelector("span", "a-size-base a-color-tertiary cr-vote-text")
        ),
        "rating": text(ElementSelector("span", "a-icon-alt")),
        "verification": text(
            ElementSelector("span", "a-size-mini a-color-state a-text-bold")
        ),
        "color": text(
            ElementSelector("a", "a-size-mini a-link-normal a-color-secondary")
        ),
    },
)


def strip_label(variant_text: Column) -> Column:
    """Strip the leading label from the variant text by length, without checking its content."""
    return F.substr(variant_text, F.lit(len(_VARIANT_LABEL) + 1))


def reviews_url(review_link: Column) -> Column:
    """Build the URL of a product's reviews, sorted newest first, without a page number."""
    return concat_text(F.col("review_prefix"), review_link, "&sortBy=recent")


class Az(Site):
    """Adapter for az. Review pages need a product title and overall rating to be usable; other pages always are."""

    code = "az"
    formats = {
        LISTING: _LISTING_LAYOUT,
        PRODUCT_PAGE: _PRODUCT_LAYOUT,
        REVIEWS: _REVIEWS_LAYOUT,
    }
    first_review_page = 1
    linked_series = {LISTING: "&page=", REVIEWS: "&pageNumber="}
    star_labels = tuple(f"5 üzerinden {stars},0 yıldız" for stars in range(1, 6))

    def read_listing(self, page: Column) -> PageContent:
        entries = F.transform(
            page["records"], lambda anchor, pos: self.entry(pos, link=anchor["href"])
        )
        return PageContent(
            usable=F.lit(True), entries=entries, has_next=~page["is_last"]
        )

    def read_product(self, page: Column) -> PageContent:
        return PageContent(usable=F.lit(True), review_ref=page["review_link"])

    def read_reviews(self, page: Column) -> PageContent:
        title = page["product_title"]
        total_rating = page["total_rating"]
        is_usable = title.isNotNull() & total_rating.isNotNull()

        def build_review(item: Column) -> Column:
            fields = {name: item[name] for name in _REVIEWS_LAYOUT.record_fields} | {
                "color": strip_label(item["color"])
            }
            return self.review(
                product_title=value_if_present(title != "", title),
                total_rating=value_if_present(total_rating != "", total_rating),
                product_url=F.col("url"),
                **{name: fill_missing(col) for name, col in fields.items()},
            )

        return PageContent(
            usable=is_usable,
            reviews=F.when(is_usable, F.transform(page["records"], build_review)),
            has_next=is_usable & page["has_bar"] & ~page["is_last"],
        )

    def listing_page_url(self, page_no: Column) -> Column:
        return concat_text(F.col("listing_url"), self.linked_series[LISTING], page_no)

    def product_url(self, link: Column) -> Column:
        return concat_text(F.col("host"), "/", link)

    def review_page_url(self, review_ref: Column, page_no: Column) -> Column:
        return concat_text(
            reviews_url(review_ref), self.linked_series[REVIEWS], page_no
        )

    def review_pages(self, lossless: bool) -> ReviewPageRange:
        return ReviewPageRange(last=F.coalesce("page_count", F.lit(1)))

    def has_reviews(self) -> Column:
        return F.col("review_ref").isNotNull()

    def review_date(self, col: Column) -> Column:
        return turkish_date(col)

    def likes(self, col: Column) -> Column:
        count_text = F.replace(
            extract_full_match(col, _HELPFUL_VOTES_PATTERN), F.lit("Bir"), F.lit("1")
        )
        return F.replace(count_text, F.lit(".")).try_cast("int")

    def verified(self, col: Column) -> Column:
        return F.when(col == _VERIFIED_BADGE, True).otherwise(super().verified(col))

    def site_rating(self, col: Column) -> Column:
        return F.translate(
            extract_full_match(col, "5 üzerinden ([0-9],[0-9])"), ",", "."
        ).try_cast("decimal(3,2)")
