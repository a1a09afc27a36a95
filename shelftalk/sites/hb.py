"""Site adapter for hb: JSON listings of products with variants, and JSON review pages per variant."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftalk.functions.cells import MISSING, value_if_present
from shelftalk.functions.dates import extract_leading_year
from shelftalk.functions.payloads import parse_json_int
from shelftalk.functions.text import concat_text, extract_full_match
from shelftalk.sites.base import LISTING, REVIEWS, PageContent, ReviewPageRange, Site

REVIEWS_PER_PAGE = 10
COLOR_PROPERTY = "Renk"
WRITTEN_REVIEW_TYPE = 1  # the contentType of a review that has text

# Properties and reactions are parsed as maps to distinguish an absent key from a null value.
_LISTING_SCHEMA = """
    pageSize string, totalProductCount string,
    products array<struct<
        customerReviewCount string, customerReviewRating string,
        variantList array<struct<sku string, properties map<string, string>>>>>
"""
_REVIEWS_SCHEMA = """
    currentItemCount string,
    data struct<approvedUserContent struct<approvedUserContentList array<struct<
        createdAt string, contentType string, star string, isPurchaseVerified string,
        product struct<name string, url string>,
        customer struct<name string, surname string, birthDate string>,
        review struct<content string>,
        reactions map<string, string>,
        order struct<merchantName string, shippingAddressCity string>>>>>
"""


def _count(value: Column) -> Column:
    return F.greatest(parse_json_int(value), F.lit(0))


def _extract_color(properties: Column) -> Column:
    color_property = F.from_json(
        F.try_element_at(properties, F.lit(COLOR_PROPERTY)), "displayValue string"
    )
    return value_if_present(
        F.map_contains_key(properties, COLOR_PROPERTY), color_property["displayValue"]
    )


def _extract_vote_count(reactions: Column, reaction: str) -> Column:
    count = F.when(
        F.map_contains_key(reactions, reaction), reactions[reaction]
    ).otherwise("0")
    return value_if_present(reactions.isNotNull(), count)


def extract_reviews(page: Column) -> Column:
    """Return the raw array of reviews from a parsed review page."""
    return page["data"]["approvedUserContent"]["approvedUserContentList"]


class Hb(Site):
    """Adapter for hb. Variants are paginated by the product-level review count, so they often duplicate reviews."""

    code = "hb"
    formats = {LISTING: _LISTING_SCHEMA, REVIEWS: _REVIEWS_SCHEMA}
    map_formats = {
        "properties": f"{COLOR_PROPERTY} struct<displayValue string>",
        "reactions": "clap string, thumbsdown string",
    }
    inherited_cells = ("color", "total_rating")
    first_review_page = 0
    pads_listings = True

    def read_listing(self, page: Column) -> PageContent:
        page_size = _count(page["pageSize"])
        product_count = _count(page["totalProductCount"])
        return PageContent(
            usable=page.isNotNull(),
            entries=F.flatten(
                F.array_compact(F.transform(page["products"], self._variants))
            ),
            page_count=F.zeroifnull(
                F.ceil(F.try_divide(product_count, page_size))
            ).cast("int"),
            page_size=F.when(page.isNotNull(), page_size),
            entry_total=product_count,
        )

    def _variants(self, product: Column, product_pos: Column) -> Column:
        return F.transform(
            product["variantList"],
            lambda variant, variant_pos: self.entry(
                product_pos,
                variant_pos,
                link=variant["sku"],
                color=_extract_color(variant["properties"]),
                total_rating=product["customerReviewRating"],
                review_count=F.zeroifnull(
                    parse_json_int(product["customerReviewCount"])
                ),
            ),
        )

    def read_reviews(self, page: Column) -> PageContent:
        current_items = F.slice(
            extract_reviews(page), 1, _count(page["currentItemCount"])
        )
        return PageContent(
            usable=page.isNotNull(), reviews=F.transform(current_items, self._record)
        )

    def _record(self, item: Column) -> Column:
        product, customer, order, reactions = (
            item[field] for field in ("product", "customer", "order", "reactions")
        )
        name_parts = (customer["name"], customer["surname"])
        return self.review(
            product_title=product["name"],
            buyer_name=value_if_present(
                F.coalesce(*name_parts).isNotNull(), F.concat_ws(" ", *name_parts)
            ),
            date=F.substring(item["createdAt"], 1, 10),
            comment=value_if_present(
                parse_json_int(item["contentType"]) == WRITTEN_REVIEW_TYPE,
                item["review"]["content"],
            ),
            votes_like=_extract_vote_count(reactions, "clap"),
            votes_dislike=_extract_vote_count(reactions, "thumbsdown"),
            rating=item["star"],
            buyer_age=F.lit(MISSING),
            born=extract_leading_year(customer["birthDate"]),
            seller=value_if_present(order.isNotNull(), order["merchantName"]),
            verification=item["isPurchaseVerified"],
            buyer_location=value_if_present(
                order.isNotNull(), order["shippingAddressCity"]
            ),
            product_url=product["url"],
        )

    def listing_page_url(self, page_no: Column) -> Column:
        return concat_text(F.col("listing_url"), "&page=", page_no)

    def product_url(self, link: Column) -> Column:
        """Return null, because listings provide only a SKU; the product URL comes from each review."""
        return F.lit(None).cast("string")

    def review_page_url(self, review_ref: Column, page_no: Column) -> Column:
        offset = page_no.cast("long") * REVIEWS_PER_PAGE
        return concat_text(
            F.col("review_prefix"),
            review_ref,
            "&from=",
            offset,
            f"&size={REVIEWS_PER_PAGE}&sortField=createdAt",
        )

    def review_pages(self, lossless: bool) -> ReviewPageRange:
        return ReviewPageRange(
            last=F.ceil(F.col("review_count") / REVIEWS_PER_PAGE) - 1
        )

    def has_reviews(self) -> Column:
        return F.col("review_count") > 0

    def site_rating(self, col: Column) -> Column:
        return extract_full_match(col, r"([0-9]\.[0-9])").try_cast("decimal(3,2)")
