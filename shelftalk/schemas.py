"""Column groups and DDL schemas for the tables that Shelftalk reads and writes."""

# The 15 review fields, in order, mapped to their headers in spreadsheets and exports.
SHEET_HEADERS = {
    "product_title": "productTitle",
    "comment_title": "commentTitle",
    "buyer_name": "buyerName",
    "date": "date",
    "comment": "comment",
    "votes_like": "votesLike",
    "votes_dislike": "votesDislike",
    "rating": "rating",
    "buyer_age": "buyerAge",
    "seller": "seller",
    "verification": "verification",
    "color": "color",
    "buyer_location": "buyerLocation",
    "total_rating": "totalRating",
    "product_url": "productURL",
}
RECORD_COLUMNS = list(SHEET_HEADERS)

# Keys that locate a review within a run. The full lineage key is unique and sorts in crawl order.
ENTRY = ["run_id", "listing_page", "product_pos"]
VARIANT_KEY = [*ENTRY, "variant_pos"]
REVIEW_PAGE_KEY = [*VARIANT_KEY, "page_no"]
LINEAGE_KEY = [*REVIEW_PAGE_KEY, "pos"]

PAGE_KEY = ["run_id", "url"]
PRODUCT_KEY = ["source", "product_key"]
REVIEW_COLUMNS = [*LINEAGE_KEY, "source", *RECORD_COLUMNS]
DATED_REVIEW_COLUMNS = [*LINEAGE_KEY, "source", "review_date", *RECORD_COLUMNS]

SITES_SCHEMA = "source string, host string, review_prefix string"
FEEDS_SCHEMA = "feed_id bigint, source string, listing_url string"
RUNS_SCHEMA = "run_id bigint, feed_id bigint, source string, run_date date"
CHECKPOINTS_SCHEMA = "run_id bigint, feed_id bigint, cutoff string"
CAPTURES_SCHEMA = (
    "capture_id bigint, source string, run_id bigint, kind string, url string, "
    "http_status int, fetched_at timestamp, body string"
)
CAPTURE_COLUMNS = [field.split()[0] for field in CAPTURES_SCHEMA.split(", ")]
LINEAGE_SCHEMA = "run_id bigint, listing_page int, product_pos int, variant_pos int, page_no int, pos int"
REVIEWS_SCHEMA = ", ".join(
    [LINEAGE_SCHEMA, *(f"{name} string" for name in ("source", *RECORD_COLUMNS))]
)
REJECTS_SCHEMA = "run_id bigint, url string, pos int, source string, reason string, fails_run boolean"
SHEET_ROWS_SCHEMA = "sheet_id bigint, row_no int, source string, cells array<string>"
PAGES_SCHEMA = "page_id bigint, url string, html string"
