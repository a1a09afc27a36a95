"""Page content jobs: JSON schema validation, selector hit rates, and ad hoc HTML extraction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.collection.pages import (
    PageType,
    select_response_candidates,
    decode_pages,
)
from shelftalk.collection.responses import body, first_answers
from shelftalk.functions.branches import case_when
from shelftalk.functions.cells import value_if_present, fill_missing
from shelftalk.functions.dates import to_utc_date
from shelftalk.functions.payloads import parse_json_int
from shelftalk.operators import html
from shelftalk.operators.html import ElementSelector, Layout
from shelftalk.schemas import PAGE_KEY
from shelftalk.sites import ALL_SITES, hb, per_site, ty
from shelftalk.sites.base import LISTING, REVIEWS, Site
from shelftalk.sources.dataset import Dataset

MONITORED_FIELDS = (
    "comment_title",
    "buyer_name",
    "date",
    "comment",
    "votes_like",
    "rating",
)


def _build_check_result(
    page: Column,
    items: Column,
    declared: Column | None = None,
    is_site_error: Column | bool = False,
) -> Column:
    item_count = F.zeroifnull(F.array_size(items))
    declared_count = (
        F.lit(None).cast("int")
        if declared is None
        else F.zeroifnull(parse_json_int(declared))
    )
    status = (
        F.when(page.isNull(), "malformed")
        .when(F.lit(is_site_error), "site_error")
        .when(item_count == 0, "empty")
        .otherwise("ok")
    )
    return F.struct(
        status.alias("status"),
        F.when(page.isNotNull(), item_count).alias("item_count"),
        F.when(page.isNotNull(), declared_count).alias("declared"),
    )


_JSON_CHECKS = {
    PageType(ALL_SITES["hb"], LISTING): lambda page: _build_check_result(
        page, page["products"], page["totalProductCount"]
    ),
    PageType(ALL_SITES["hb"], REVIEWS): lambda page: _build_check_result(
        page, hb.extract_reviews(page), page["currentItemCount"]
    ),
    PageType(ALL_SITES["ty"], LISTING): lambda page: _build_check_result(
        page, page["result"]["products"]
    ),
    PageType(ALL_SITES["ty"], REVIEWS): lambda page: _build_check_result(
        page,
        ty.extract_review_result(page)["content"],
        ty.extract_review_result(page)["totalPages"],
        ~ty.has_success_status(page),
    ),
}


def validate_json_responses(captures: DataFrame) -> DataFrame:
    """Return the parse status, item count and declared count of each JSON response."""
    page_types = list(_JSON_CHECKS)
    check_result = case_when(
        (page_type.matches(), check(F.col(page_type.name)))
        for page_type, check in _JSON_CHECKS.items()
    )
    validated = decode_pages(
        select_response_candidates(captures, page_types), page_types
    ).select(*PAGE_KEY, "capture_id", "source", "kind", check_result.alias("verdict"))
    return first_answers(validated).select("capture_id", "source", "kind", "verdict.*")


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every JSON response against its site's schema and report its status and item counts."""
    return validate_json_responses(Dataset(spark, data_dir).captures)


def compute_selector_hit_rates(captures: DataFrame) -> DataFrame:
    """Compute selector hit rates per HTML site, UTC day and field. A drop indicates a markup change."""
    html_sites = [
        site for site in ALL_SITES.values() if isinstance(site.formats[REVIEWS], Layout)
    ]

    def parse_field_presence(site: Site) -> Column:
        layout = site.formats[REVIEWS]
        presence_checks = {
            name: html.exists(*layout.record_fields[name].path)
            for name in MONITORED_FIELDS
        }
        return html.parse_html(
            F.when(F.col("source") == site.code, body()),
            Layout({}, layout.record, presence_checks),
        )

    reviews = F.col("page.records")
    pages = (
        select_response_candidates(
            captures, [PageType(site, REVIEWS) for site in html_sites]
        )
        .withColumn("page", per_site(parse_field_presence, html_sites))
        .select(
            *PAGE_KEY,
            "capture_id",
            "source",
            to_utc_date(F.col("fetched_at")).alias("fetch_day"),
            F.size(reviews).alias("reviews"),
            (F.size(reviews) > 0).cast("int").alias("review"),
            *(
                F.size(F.array_remove(reviews[name], False)).alias(name)
                for name in MONITORED_FIELDS
            ),
        )
    )
    examined_count = F.when(F.col("field") == "review", 1).otherwise(F.col("reviews"))
    return (
        first_answers(pages)
        .unpivot(
            ["source", "fetch_day", "reviews"],
            ["review", *MONITORED_FIELDS],
            "field",
            "found",
        )
        .groupBy("source", "fetch_day", "field")
        .agg(F.sum(examined_count).alias("examined"), F.sum("found").alias("found"))
        .withColumn("hit_rate", F.try_divide("found", "examined"))
    )


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily HTML selector hit rates. A drop indicates that a site changed its markup."""
    return compute_selector_hit_rates(Dataset(spark, data_dir).captures)


def html_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each paragraph in the ``pages`` table with its text, first bold text and whether it has a line break."""
    fields = {
        "record_text": html.text(),
        "bold_text": html.text(ElementSelector("b")),
        "has_break": html.exists(ElementSelector("br")),
    }
    paragraphs = html.extract_records(
        Dataset(spark, data_dir).pages, "page_id", ElementSelector("p"), fields
    )
    return paragraphs.withColumn("bold_text", fill_missing(F.col("bold_text")))


def html_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, ad text, heading, language, first navigation link and footer flag of each page in ``pages``."""
    fields = {
        "title": html.text(ElementSelector("title")),
        "ad_text": html.text(ElementSelector("div", "ad")),
        "heading": html.text(ElementSelector("article"), ElementSelector("h1")),
        "lang": html.attribute("lang", ElementSelector("html")),
        "first_link": html.attribute(
            "href", ElementSelector("nav"), ElementSelector("a")
        ),
        "has_footer": html.exists(ElementSelector("footer")),
    }
    title = F.col("title")
    return html.extract_fields(
        Dataset(spark, data_dir).pages, "page_id", fields
    ).withColumns(
        {
            "title": value_if_present(title != "", title),
            "ad_text": fill_missing(F.col("ad_text")),
            "heading": fill_missing(F.col("heading")),
        }
    )
