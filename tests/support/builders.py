"""Builders for hand-written test rows. All values are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

from shelftalk import schemas
from tests.support.awkward import SITES
from tests.support.cells import CELL_COLUMNS, format_rating_cell
from tests.support.tables import InputTables

NOON = datetime(2024, 1, 10, 12, tzinfo=UTC)


def review(product="p", stars=5, source="hb", **cells):
    """Build a review store row. ``numbered`` adds its position and, if none is set, a unique buyer name."""
    defaults = {
        "run_id": 1,
        "listing_page": 1,
        "product_pos": 0,
        "variant_pos": 0,
        "page_no": 0,
        "date": "2024-01-01",
    }
    url = f"https://{source}.example/{product}"
    return (
        defaults
        | {
            "source": source,
            "rating": format_rating_cell(source, stars),
            "product_url": url,
        }
        | cells
    )


def numbered(reviews):
    return [
        dict.fromkeys(CELL_COLUMNS) | {"pos": pos, "buyer_name": f"buyer {pos}"} | row
        for pos, row in enumerate(reviews)
    ]


def make_reviews_df(spark, reviews):
    return spark.createDataFrame(numbered(reviews), schemas.REVIEWS_SCHEMA)


def capture(capture_id, status=200, seconds=0, **overrides):
    defaults = {
        "source": "hb",
        "run_id": 1,
        "kind": "reviews",
        "url": "u",
        "body": None,
    }
    attempt = {
        "capture_id": capture_id,
        "http_status": status,
        "fetched_at": NOON + timedelta(seconds=seconds),
    }
    return defaults | attempt | overrides


def make_hb_page(*days, stars=5):
    """Build the JSON body of an hb review page with one review for each given day of January 2024."""
    product = {"url": "https://hb.example/p"}
    items = [
        {
            "createdAt": f"2024-01-{day:02}T10:00:00+03:00",
            "star": stars,
            "product": product,
        }
        for day in days
    ]
    data = {"approvedUserContent": {"approvedUserContentList": items}}
    return json.dumps({"currentItemCount": len(items), "data": data})


def make_hb_feed(data_dir, *runs, **other_tables):
    """Write input tables for a single-product hb feed. Each run is a (day of January 2024, review page bodies) tuple."""
    feed = {"feed_id": 1, "source": "hb", "listing_url": "https://hb.example/s?q=1"}
    run_rows, captures = [], []
    for run_id, (day, pages) in enumerate(runs, 1):
        run_rows.append({**feed, "run_id": run_id, "run_date": date(2024, 1, day)})
        entry = {"customerReviewCount": 10 * len(pages), "variantList": [{"sku": "S"}]}
        listing = json.dumps(
            {"pageSize": 24, "totalProductCount": 1, "products": [entry]}
        )
        bodies = {("listing", f"{feed['listing_url']}&page=1"): listing}
        for page_no, body in enumerate(pages):
            bodies[
                "reviews",
                f"{SITES[0]['review_prefix']}S&from={10 * page_no}&size=10&sortField=createdAt",
            ] = body
        for (kind, url), body in bodies.items():
            captures.append(
                capture(len(captures), run_id=run_id, kind=kind, url=url, body=body)
            )
    return InputTables.write(
        data_dir,
        sites=SITES,
        feeds=[feed],
        runs=run_rows,
        captures=captures,
        **other_tables,
    )
