"""Parser for ty: a fixed number of JSON listing pages, and JSON review pages keyed by product and merchant ID."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftalk.functions.payloads import parse_json_int
from shelftalk.functions.text import concat_text
from shelftalk.sites.base import LISTING, REVIEWS, PageContent, ReviewPageRange, Site

# The site's pagination limits: listing pages per feed, and review pages per product.
LISTING_PAGES = 20
MAX_REVIEW_PAGES = 100

_PRODUCT_LINK_PATTERN = r"-([0-9]+)\?boutiqueId=[0-9]+&merchantId=([0-9]+)\z"

_LISTING_SCHEMA = "result struct<products array<struct<name string, url string>>>"
_REVIEWS_SCHEMA = """
    statusCode string,
    result struct<productReviews struct<totalPages string, content array<struct<
        commentTitle string, userFullName string, commentDateISOtype string, comment string,
        reviewLikeCount string, rate string, sellerName string, trusted string>>>>
"""


def extract_url_ids(link: Column) -> tuple[Column, Column]:
    """Extract the product and merchant IDs from the end of a product link. Both are null if the link is malformed."""
    is_valid = link.rlike(_PRODUCT_LINK_PATTERN)
    return tuple(
        F.when(is_valid, F.regexp_extract(link, _PRODUCT_LINK_PATTERN, group))
        for group in (1, 2)
    )


def extract_review_result(page: Column) -> Column:
    """Return the struct of a parsed review page that contains ``content`` and ``totalPages``."""
    return page["result"]["productReviews"]


def has_success_status(page: Column) -> Column:
    """Return whether a parsed review page reports status 200 in its body. Never null."""
    return parse_json_int(page["statusCode"]).eqNullSafe(200)


class Ty(Site):
    """Site adapter for ty.

    A review page that reports an error in its body counts as usable, but yields no reviews and no page count.
    """

    code = "ty"
    formats = {LISTING: _LISTING_SCHEMA, REVIEWS: _REVIEWS_SCHEMA}
    inherited_cells = ("product_title", "product_url")
    first_review_page = 0
    reviews_carry_status = True

    def read_listing(self, page: Column) -> PageContent:
        entries = F.transform(
            page["result"]["products"],
            lambda product, pos: self.entry(
                pos, link=product["url"], product_title=product["name"]
            ),
        )
        return PageContent(usable=page.isNotNull(), entries=entries)

    def read_reviews(self, page: Column) -> PageContent:
        is_success = has_success_status(page)
        result = extract_review_result(page)
        is_first_page = self.declares_page_count(F.col("url"))
        return PageContent(
            usable=page.isNotNull(),
            reviews=F.when(is_success, F.transform(result["content"], self._record)),
            page_count=F.when(
                is_success & is_first_page,
                F.zeroifnull(parse_json_int(result["totalPages"])),
            ),
        )

    def _record(self, item: Column) -> Column:
        return self.review(
            comment_title=item["commentTitle"],
            buyer_name=item["userFullName"],
            date=item["commentDateISOtype"],
            comment=item["comment"],
            votes_like=item["reviewLikeCount"],
            rating=item["rate"],
            seller=item["sellerName"],
            verification=item["trusted"],
        )

    def listing_page_url(self, page_number: Column) -> Column:
        return concat_text(F.col("listing_url"), "&pi=", page_number, "&culture=tr-TR")

    def last_listing_page(self, page_count: Column) -> Column:
        return F.lit(LISTING_PAGES)

    def product_url(self, link: Column) -> Column:
        return concat_text(F.col("host"), link)

    def review_ref(self, link: Column) -> Column:
        product_id, merchant_id = extract_url_ids(link)
        return concat_text(product_id, "?merchantId=", merchant_id)

    def review_page_url(self, review_ref: Column, page_number: Column) -> Column:
        return concat_text(
            F.col("review_prefix"),
            review_ref,
            "&culture=tr-TR&order=1&page=",
            page_number,
        )

    def review_pages(self, lossless: bool) -> ReviewPageRange:
        """Return the range of review pages to collect.

        Standard (non-lossless) mode skips page 1 and the last page, unless the page count exceeds ``MAX_REVIEW_PAGES``.
        """
        page_count = F.zeroifnull("page_count")
        include_all = F.lit(lossless) | (page_count > MAX_REVIEW_PAGES)
        last_page = F.when(
            include_all, F.least(page_count, F.lit(MAX_REVIEW_PAGES)) - 1
        ).otherwise(page_count - 2)
        return ReviewPageRange(
            last=F.greatest(last_page, F.lit(0)),
            needed=include_all | (F.col("page_no") != 1),
        )

    def has_reviews(self) -> Column:
        return F.col("page_count") > 0

    def declares_page_count(self, url: Column) -> Column:
        return url.endswith("&page=0")
