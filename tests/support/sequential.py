"""Sequential reference implementation of review collection, processing one run, page and review at a time."""

import json
import math
import re
from datetime import date, timedelta
from functools import cache
from itertools import count, takewhile

from tests.support import dom
from tests.support.cells import CELL_COLUMNS, parse_date_cell, grouped, is_digits

_parse_html = cache(dom.parse)


def get_nested(value, *keys):
    for key in keys:
        value = (value or {}).get(key)
    return value


def written(value):
    """Serialize a JSON scalar as cell text, leaving strings and None unchanged."""
    return value if value is None or isinstance(value, str) else json.dumps(value)


def get_node_text(node):
    return node.text if node else "NE"


def json_object(body):
    try:
        value = json.loads(body or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def responses(captures):
    """Return the first capture with an accepted HTTP status for each (run_id, url)."""
    responses_by_key = {}
    for capture in sorted(captures, key=lambda row: row["capture_id"]):
        accepts_any_status = (capture["source"], capture["kind"]) == ("ty", "reviews")
        if capture["http_status"] == 200 or (
            accepts_any_status and capture["http_status"] is not None
        ):
            responses_by_key.setdefault((capture["run_id"], capture["url"]), capture)
    return responses_by_key


class SiteCrawl:
    """Base class for a single run's site crawl. Records products, required pages, reviews and errors."""

    def __init__(self, run, feed, site, responses_by_key, lossless):
        self.run = run
        self.lossless = lossless
        self._answers = responses_by_key
        self.listing_url = feed["listing_url"]
        self.host = site["host"]
        self.prefix = site["review_prefix"]
        self.ids = {name: run[name] for name in ("run_id", "feed_id", "source")}
        self.listing_pages = []
        self.products = []
        self.review_pages = []
        self.problems = {}
        self.go()

    @property
    def fails(self):
        return bool(
            {"no_response", "bad_body", "bad_review"} & set(self.problems.values())
        )

    @property
    def reviews(self):
        return [review for page in self.review_pages for review in page["reviews"]]

    def answer(self, url):
        return self._answers.get((self.run["run_id"], url))

    def need(self, url, parser, page_log=None, **position):
        """Return the parsed page, or record an error and return None if it is missing or invalid."""
        response = self.answer(url)
        page = parser(response["body"]) if response else None
        if page is None:
            self.problems[url, -1] = "bad_body" if response else "no_response"
        if page_log is not None:
            outcome = {
                "capture_id": get_nested(response, "capture_id"),
                "usable": page is not None,
            }
            page_log.append(
                {
                    **self.ids,
                    **position,
                    "url": url,
                    **outcome,
                    "reviews": [],
                    "is_read": False,
                }
            )
        return page

    def listed(self, number, pos, variant_pos=0, **fields):
        position = {
            "listing_page": number,
            "product_pos": pos,
            "variant_pos": variant_pos,
        }
        self.products.append({**self.ids, **position, **fields})
        return position, self.products[-1]

    def read(self, records):
        """Append parsed records to the current review page. A None record marks a malformed review."""
        page = self.review_pages[-1]
        page["is_read"] = True
        position = {
            name: page[name]
            for name in ("listing_page", "product_pos", "variant_pos", "page_no", "url")
        }
        for pos, cells in enumerate(records):
            if cells is None:
                self.problems[page["url"], pos] = "bad_review"
                continue
            review_date = parse_date_cell(self.run["source"], cells["date"])
            if review_date is None:
                self.problems[page["url"], pos] = "undated"
            record = dict.fromkeys(CELL_COLUMNS, "n/a") | cells
            page["reviews"].append(
                {
                    **self.ids,
                    **position,
                    "pos": pos,
                    "review_date": review_date,
                    **record,
                }
            )


class HbCrawl(SiteCrawl):
    def go(self):
        first_page = self.listing(1)
        page_size = get_nested(first_page, "pageSize") or 0
        remaining = get_nested(first_page, "totalProductCount") or 0
        if page_size < 1 or remaining < 1:
            return
        for number in range(1, math.ceil(remaining / page_size) + 1):
            page = first_page if number == 1 else self.listing(number)
            product_count = min(
                page_size if page is None else page.get("pageSize") or 0, remaining
            )
            remaining -= product_count
            for pos, entry in enumerate(
                (get_nested(page, "products") or [])[:product_count]
            ):
                for variant_pos, variant in enumerate(
                    get_nested(entry, "variantList") or []
                ):
                    self.variant(number, pos, variant_pos, entry, variant)

    def listing(self, number):
        return self.need(
            f"{self.listing_url}&page={number}",
            json_object,
            self.listing_pages,
            listing_page=number,
        )

    def variant(self, number, pos, variant_pos, entry, variant):
        sku = get_nested(variant, "sku")
        properties = get_nested(variant, "properties") or {}
        color = (
            get_nested(properties, "Renk", "displayValue")
            if "Renk" in properties
            else "NE"
        )
        review_count = entry.get("customerReviewCount") or 0
        rating = entry.get("customerReviewRating")
        details = {
            "sku": sku,
            "color": color,
            "review_count": review_count,
            "total_rating": rating,
        }
        position, _ = self.listed(number, pos, variant_pos, **details)
        if sku is None:
            self.problems[self.listing_pages[-1]["url"], pos] = "bad_link"
            return
        for page_no, offset in enumerate(range(0, review_count, 10)):
            url = f"{self.prefix}{sku}&from={offset}&size=10&sortField=createdAt"
            page = self.need(
                url, json_object, self.review_pages, **position, page_no=page_no
            )
            if page is not None:
                product_fields = {"color": color, "total_rating": written(rating)}
                self.read(
                    cells | product_fields
                    for cells in parse_hb_records(page, self.run["run_date"].year)
                )


def parse_hb_records(page, run_year):
    items = (
        get_nested(page, "data", "approvedUserContent", "approvedUserContentList") or []
    )
    for item in items[: page.get("currentItemCount") or 0]:
        names = [
            name
            for name in (
                get_nested(item, "customer", "name"),
                get_nested(item, "customer", "surname"),
            )
            if name is not None
        ]
        birth_year = (get_nested(item, "customer", "birthDate") or "")[:4]
        reactions, order = get_nested(item, "reactions"), get_nested(item, "order")
        created_at = get_nested(item, "createdAt")
        yield {
            "product_title": get_nested(item, "product", "name"),
            "product_url": get_nested(item, "product", "url"),
            "buyer_name": " ".join(names) if names else "NE",
            "buyer_age": (
                str(run_year - int(birth_year)) if is_digits(birth_year, 4) else "NE"
            ),
            "date": created_at and created_at[:10],
            "comment": (
                get_nested(item, "review", "content")
                if get_nested(item, "contentType") == 1
                else "NE"
            ),
            "rating": written(get_nested(item, "star")),
            "verification": written(get_nested(item, "isPurchaseVerified")),
            **{
                column: "NE" if parent is None else written(parent.get(key, default))
                for column, parent, key, default in (
                    ("votes_like", reactions, "clap", 0),
                    ("votes_dislike", reactions, "thumbsdown", 0),
                    ("seller", order, "merchantName", None),
                    ("buyer_location", order, "shippingAddressCity", None),
                )
            },
        }


class TyCrawl(SiteCrawl):
    # Maps each output column to its JSON key.
    KEYS = {
        "comment_title": "commentTitle",
        "buyer_name": "userFullName",
        "date": "commentDateISOtype",
        "comment": "comment",
        "votes_like": "reviewLikeCount",
        "rating": "rate",
        "seller": "sellerName",
        "verification": "trusted",
    }

    def go(self):
        for number in range(1, 21):
            url = f"{self.listing_url}&pi={number}&culture=tr-TR"
            page = self.need(url, json_object, self.listing_pages, listing_page=number)
            for pos, entry in enumerate(get_nested(page, "result", "products") or []):
                link = get_nested(entry, "url")
                product_url = None if link is None else self.host + link
                product_fields = {
                    "product_title": get_nested(entry, "name"),
                    "product_url": product_url,
                }
                position, product = self.listed(
                    number,
                    pos,
                    **product_fields,
                    product_id=None,
                    merchant_id=None,
                    total_pages=None,
                )
                id_match = re.search(
                    r"-([0-9]+)\?boutiqueId=[0-9]+&merchantId=([0-9]+)\Z", link or ""
                )
                if not id_match:
                    self.problems[url, pos] = "bad_link"
                    continue
                product["product_id"], product["merchant_id"] = id_match.groups()
                product["total_pages"] = self.review_page(
                    position, id_match, 0, product_fields
                )
                for page_no in range(1, 100):
                    total_pages = product["total_pages"] or 0
                    if page_no < total_pages and (
                        self.lossless
                        or total_pages > 100
                        or page_no not in (1, total_pages - 1)
                    ):
                        self.review_page(position, id_match, page_no, product_fields)

    def review_page(self, position, id_match, page_no, product_fields):
        url = f"{self.prefix}{id_match[1]}?merchantId={id_match[2]}&culture=tr-TR&order=1&page={page_no}"
        page = self.need(
            url, json_object, self.review_pages, **position, page_no=page_no
        )
        if get_nested(page, "statusCode") != 200:
            return None
        result = get_nested(page, "result", "productReviews")
        items = get_nested(result, "content") or []
        self.read(
            {
                column: written(get_nested(item, key))
                for column, key in self.KEYS.items()
            }
            | product_fields
            for item in items
        )
        return get_nested(result, "totalPages") or 0


def find_az_elements(review_node):
    """Return the HTML element for each column of an az review."""
    title_class = "a-size-base a-link-normal review-title a-color-base review-title-content a-text-bold"
    return {
        "comment_title": review_node.first("a", title_class).first("span"),
        "buyer_name": review_node.first("span", "a-profile-name"),
        "date": review_node.first("span", "review-date", "data-hook"),
        "comment": review_node.first(
            "span", "a-size-base review-text review-text-content"
        ).first("span"),
        "votes_like": review_node.first(
            "span", "a-size-base a-color-tertiary cr-vote-text"
        ),
        "rating": review_node.first("span", "a-icon-alt"),
        "verification": review_node.first(
            "span", "a-size-mini a-color-state a-text-bold"
        ),
        "color": review_node.first("a", "a-size-mini a-link-normal a-color-secondary"),
    }


class AzCrawl(SiteCrawl):
    # CSS classes of a product link and of the disabled "next" button on the last listing page.
    ENTRY = "a-link-normal s-underline-text s-underline-link-text s-link-style a-text-normal"
    LAST_LISTING = "s-pagination-item s-pagination-next s-pagination-disabled"

    def go(self):
        for number in count(1):
            url = f"{self.listing_url}&page={number}"
            if number > 1 and not self.answer(url):
                return
            page = self.need(url, _parse_html, self.listing_pages, listing_page=number)
            if page is None:
                return
            for pos, anchor in enumerate(page.all("a", self.ENTRY)):
                position, product = self.listed(
                    number, pos, product_url=None, reviews_url=None
                )
                if "href" in anchor.attrs:
                    self.follow(position, product, anchor.attrs["href"])
                else:
                    self.problems[url, pos] = "bad_link"
            if page.first("span", self.LAST_LISTING):
                return

    def follow(self, position, product, href):
        product["product_url"] = f"{self.host}/{href}"
        page = self.need(product["product_url"], _parse_html) or dom.MISSING_NODE
        link = page.first("a", "a-link-emphasis a-text-bold").attrs.get("href")
        if link is None:
            return
        product["reviews_url"] = f"{self.prefix}{link}&sortBy=recent"
        for page_no in count(1):
            url = f"{product['reviews_url']}&pageNumber={page_no}"
            page = self.need(
                url, self.with_header, self.review_pages, **position, page_no=page_no
            )
            if page is None:
                return
            product_fields = {
                column: node.text or "NE" for column, node in self.header(page).items()
            } | {"product_url": url}
            self.read(
                self.cells(review_node) | product_fields
                for review_node in page.all("div", "a-section celwidget")
            )
            if not page.first("div", "cm_cr-pagination_bar", "id") or page.first(
                "li", "a-disabled a-last"
            ):
                return

    @staticmethod
    def header(page):
        return {
            "product_title": page.first("a", "product-link", "data-hook"),
            "total_rating": page.first("span", "a-size-medium a-color-base"),
        }

    def with_header(self, body):
        page = _parse_html(body)
        return page if all(self.header(page).values()) else None

    @staticmethod
    def cells(review_node):
        elements = find_az_elements(review_node)
        color = elements["color"].text[6:] if elements["color"] else "NE"
        return {column: get_node_text(node) for column, node in elements.items()} | {
            "color": color
        }


def find_n11_elements(review_node):
    """Return the HTML element for each column of an n11 review."""
    return {
        "comment_title": review_node.first("h5", "commentTitle"),
        "buyer_name": review_node.first("span", "userName"),
        "date": review_node.first("span", "commentDate"),
        "comment": review_node.first("p"),
        "votes_like": review_node.first("em"),
        "rating": review_node.first("div", "ratingCont").first("span"),
    }


class N11Crawl(SiteCrawl):
    def go(self):
        page = (
            self.need(self.listing_url, _parse_html, self.listing_pages, listing_page=1)
            or dom.MISSING_NODE
        )
        for pos, item in enumerate(page.all("li", "column")):
            link_attrs = item.first("a").attrs
            product_fields = {
                "product_title": link_attrs.get("title"),
                "product_url": link_attrs.get("href"),
            }
            position, product = self.listed(
                1, pos, **product_fields, product_id=None, page_count=None
            )
            if "href" not in link_attrs:
                self.problems[self.listing_url, pos] = "bad_link"
                continue
            product["product_id"] = self.need(link_attrs["href"], self.product_id)
            if product["product_id"] is not None:
                self.follow(position, product, product_fields)

    def follow(self, position, product, product_fields):
        page_no = last_page_no = 1
        while page_no <= last_page_no:
            url = f"{self.prefix}?page={page_no}&productId={product['product_id']}"
            parser = self.counted if page_no == 1 else _parse_html
            page = self.need(
                url, parser, self.review_pages, **position, page_no=page_no
            )
            if page is not None and page_no == 1:
                page_count_node = page.first("span", "pageCount")
                product["page_count"] = (
                    int(page_count_node.text) if page_count_node else None
                )
                last_page_no = (
                    product["page_count"] if page_count_node else int(self.lossless)
                )
            if page is not None and page_no <= last_page_no:
                self.read(
                    self.cells(review_node, product_fields)
                    for review_node in page.all("li", "comment")
                )
            page_no += 1

    @staticmethod
    def product_id(body):
        return _parse_html(body).first("input", "productId", "id").attrs.get("value")

    @staticmethod
    def counted(body):
        page = _parse_html(body)
        page_count_node = page.first("span", "pageCount")
        return (
            page
            if not page_count_node or is_digits(page_count_node.text.strip())
            else None
        )

    @staticmethod
    def cells(review_node, product_fields):
        elements = find_n11_elements(review_node)
        if elements["date"] and not (
            parse_date_cell("n11", elements["date"].text)
            and elements["buyer_name"]
            and elements["rating"]
        ):
            return None
        classes = elements["rating"].attrs.get("class")
        rating = classes and " ".join(classes.split()) if elements["rating"] else "NE"
        return (
            {column: get_node_text(node) for column, node in elements.items()}
            | product_fields
            | {"rating": rating}
        )


_CRAWL_CLASSES = {"hb": HbCrawl, "az": AzCrawl, "n11": N11Crawl, "ty": TyCrawl}


class SequentialCollection:
    """Collect all pending runs from the input tables sequentially, in run_id order."""

    def __init__(self, tables, lossless=False, allow_rejects=False):
        feeds = {feed["feed_id"]: feed for feed in tables["feeds"]}
        sites = {site["source"]: site for site in tables["sites"]}
        responses_by_key = responses(tables["captures"])
        latest_checkpoints = {
            checkpoint["feed_id"]: checkpoint
            for checkpoint in sorted(
                tables["checkpoints"], key=lambda row: row["run_id"]
            )
        }
        self.given_cutoffs = {
            feed_id: self._cutoff(latest_checkpoints.get(feed_id)) for feed_id in feeds
        }
        self.cutoffs = dict(self.given_cutoffs)
        self.visits = []
        for run in sorted(tables["runs"], key=lambda row: row["run_id"]):
            checkpoint = latest_checkpoints.get(run["feed_id"])
            if checkpoint is None or run["run_id"] > checkpoint["run_id"]:
                crawl = _CRAWL_CLASSES[run["source"]](
                    run,
                    feeds[run["feed_id"]],
                    sites[run["source"]],
                    responses_by_key,
                    lossless,
                )
                self._settle(crawl, allow_rejects)
                self.visits.append(crawl)

    @staticmethod
    def _cutoff(checkpoint):
        cutoff_text = get_nested(checkpoint, "cutoff") or ""
        return (len(cutoff_text) == 10 and parse_date_cell("hb", cutoff_text)) or date(
            1900, 1, 1
        )

    def _settle(self, crawl, allow_rejects):
        feed_id = crawl.run["feed_id"]
        run_date = crawl.run["run_date"]
        crawl.cutoff, crawl.succeeds, crawl.kept = (
            self.cutoffs[feed_id],
            allow_rejects or not crawl.fails,
            [],
        )

        def is_new(review):
            review_date = review["review_date"]
            return (
                review_date is not None
                and review_date > crawl.cutoff
                and (not crawl.lossless or review_date < run_date)
            )

        if crawl.succeeds:
            select_reviews = (
                filter if crawl.lossless or crawl.run["source"] == "n11" else takewhile
            )
            crawl.kept = [
                review
                for page in crawl.review_pages
                for review in select_reviews(is_new, page["reviews"])
            ]
            self.cutoffs[feed_id] = (
                max(crawl.cutoff, run_date - timedelta(days=1))
                if crawl.lossless
                else run_date
            )
        crawl.next_cutoff = self.cutoffs[feed_id]

    def rows(self, attribute, source=None):
        """Concatenate ``kept``, ``reviews``, ``products``, ``listing_pages`` or ``review_pages`` across crawls."""
        return [
            row
            for crawl in self.visits
            if source in (None, crawl.run["source"])
            for row in getattr(crawl, attribute)
        ]

    def visits_by_feed(self):
        return grouped(self.visits, lambda crawl: crawl.run["feed_id"])
