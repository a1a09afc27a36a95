"""Generate a small set of input tables with a high density of edge cases.

All data is synthetic, including the names, the reviews and the deliberately malformed pages.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from html import escape
from itertools import count

from tests.support.cells import (
    CELL_COLUMNS,
    LINEAGE_COLUMNS,
    MONTHS,
    format_rating_cell,
)
from tests.support.sequential import AzCrawl

SITES = [
    {
        "source": "hb",
        "host": "https://hb.example",
        "review_prefix": "https://hb.example/contents?sku=",
    },
    {
        "source": "az",
        "host": "https://az.example",
        "review_prefix": "https://az.example/",
    },
    {
        "source": "n11",
        "host": "https://n11.example",
        "review_prefix": "https://n11.example/reviews",
    },
    {
        "source": "ty",
        "host": "https://ty.example",
        "review_prefix": "https://ty.example/review/",
    },
]
HEADERS = (
    "productTitle commentTitle buyerName date comment votesLike votesDislike rating buyerAge seller "
    "verification color buyerLocation totalRating productURL"
).split()
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NE",
    "n/a",
    "N/A",
    'a,"b"\r\nc\\',
    "\r",
    "<b>iyi</b> &amp; 😡",
    " İYİ\tdeğil\u00a0",
    "null",
]
_FIRST_DAY = date(2023, 12, 24)
_MALFORMED_BODIES = [
    None,
    "",
    "<html>blocked</html>",
    '{"pageSize": 2',
    "[{}]",
    "null",
    "{} {}",
    "{}x",
    "{'a': 1}",
]


class _FakeCrawler:
    """Generate captures for crawl runs. ``trouble`` is the probability that a page is missing or malformed."""

    def __init__(self, rng):
        self.chance = rng
        self.pick = lambda *options: rng.choice(options)
        self.captures, self._ids = [], count(1)

    def crawl(self, run, site, listing_url, trouble):
        self.run, self.trouble = run, trouble
        self.clock = datetime.combine(
            run["run_date"], datetime.min.time(), UTC
        ) + timedelta(hours=23, minutes=50)
        getattr(self, run["source"])(listing_url, site["host"], site["review_prefix"])

    def troubled(self):
        return self.chance.random() < self.trouble

    def rarely(self, default, *edge_cases):
        return (
            self.chance.choice(edge_cases) if self.chance.random() < 0.15 else default
        )

    def day(self):
        return self.run["run_date"] - timedelta(
            days=self.pick(-1, 0, 0, 1, 1, 2, 3, 4, 9)
        )

    def text(self):
        return self.rarely(f"yorum {self.chance.randrange(3)}", *EDGE_CASE_TEXTS)

    def attempt(self, kind, url, status, body):
        self.clock += timedelta(
            seconds=self.pick(0, 1, 20, 30, 60), microseconds=self.pick(0, 0, 0, 1)
        )
        capture = {
            "capture_id": next(self._ids),
            "kind": kind,
            "url": url,
            "http_status": status,
            "body": body,
        }
        self.captures += [
            {**self.run, **capture, "fetched_at": self.clock}
        ] * self.rarely(1, 2, 3)

    def fetch(self, kind, url, body):
        body = body if isinstance(body, str) else json.dumps(body)
        accepts_any_status = (self.run["source"], kind) == ("ty", "reviews")
        for _ in range(self.rarely(0, 1, 3, 5)):
            self.attempt(
                kind,
                url,
                None if accepts_any_status else self.pick(None, 403, 429, 503),
                self.pick(None, "no"),
            )
        if self.troubled():
            return
        status = self.rarely(200, 500) if accepts_any_status else 200
        self.attempt(
            kind,
            url,
            status,
            self.chance.choice(_MALFORMED_BODIES) if self.troubled() else body,
        )
        if self.rarely(False, True):
            self.attempt(kind, url, 200, self.pick(body, "{}"))

    def hb(self, listing_url, _host, prefix):
        page_size = self.rarely(2, 0, None, 3)
        total_products = self.rarely(5, 0, None, 1, 4)
        for page_no in range(1, 5):
            entries = [self.rarely(self.hb_entry(prefix), None, {}) for _ in range(3)]
            page = {
                "pageSize": (
                    page_size
                    if page_no == 1
                    else self.pick(page_size, page_size, 1, 3, None)
                ),
                "totalProductCount": total_products,
            }
            self.fetch(
                "listing",
                f"{listing_url}&page={page_no}",
                page | {"products": self.rarely(entries, None, [])},
            )

    def hb_entry(self, prefix):
        product_id = self.chance.randrange(7)
        review_count = self.pick(0, None, 2, 3, 10, 11)
        variants = []
        for variant in range(self.pick(1, 1, 2)):
            sku = f"S{product_id}V{variant}"
            colors = [
                {"Renk": {"displayValue": "Gri"}, "Boy": 3},
                {},
                None,
                {"Renk": None},
                {"Renk": {}},
            ]
            variants.append(
                {"sku": self.rarely(sku, None), "properties": self.rarely(*colors)}
            )
            for page_no in range(math.ceil((review_count or 0) / 10)):
                items = [
                    self.rarely(self.hb_review(product_id), None, {}) for _ in range(3)
                ]
                data = self.rarely(
                    {"approvedUserContent": {"approvedUserContentList": items}}, None
                )
                page = {"currentItemCount": self.rarely(3, 0, None, 2, 9), "data": data}
                self.fetch(
                    "reviews",
                    f"{prefix}{sku}&from={10 * page_no}&size=10&sortField=createdAt",
                    page,
                )
        rating = self.rarely(4.0, 4.3, None)
        return {
            "customerReviewCount": review_count,
            "customerReviewRating": rating,
            "variantList": variants,
        }

    def hb_review(self, product_id):
        return {
            "createdAt": self.rarely(
                f"{self.day()}T01:30:00+03:00", None, "2024-02-30", "2024-1-5", ""
            ),
            "contentType": self.rarely(1, 2, None),
            "star": self.rarely(self.pick(1, 2, 5), 0, None),
            "isPurchaseVerified": self.pick(True, False, None),
            "product": self.rarely(
                {
                    "name": f"Ütü {product_id}",
                    "url": f"https://hb.example/p{product_id}?m=1",
                },
                None,
                {},
            ),
            "customer": {
                "name": self.rarely("Deniz", None, ""),
                "surname": self.pick("K", None),
                "birthDate": self.pick("1990-12-31", None, "19x0", "2030", "199"),
            },
            "review": self.rarely({"content": self.text()}, None),
            "reactions": self.pick(
                None, {}, {"clap": 3, "wow": {}}, {"clap": None, "thumbsdown": 1}
            ),
            "order": self.pick(
                None, {}, {"merchantName": "Dükkan", "shippingAddressCity": "Kent"}
            ),
        }

    def ty(self, listing_url, _host, prefix):
        for page_no in range(1, 22):
            entries = [
                self.ty_entry(prefix) for _ in range(2 if page_no in (1, 20, 21) else 0)
            ]
            page = (
                {"result": {"products": entries}}
                if entries
                else self.pick({}, {"result": {"products": []}})
            )
            self.fetch("listing", f"{listing_url}&pi={page_no}&culture=tr-TR", page)

    def ty_entry(self, prefix):
        product_id = self.chance.randrange(7)
        total_pages = self.rarely(self.chance.randrange(7), None, 100, 101)
        for page_no in range(max(total_pages or 0, 1)):
            items = [
                self.ty_review() for _ in range(2 if page_no < 6 or page_no > 97 else 0)
            ]
            result = {
                "productReviews": {
                    "totalPages": total_pages,
                    "content": self.rarely(items, None, [None]),
                }
            }
            page = {"statusCode": self.rarely(200, 500, None), "result": result}
            self.fetch(
                "reviews",
                f"{prefix}{product_id}?merchantId=9&culture=tr-TR&order=1&page={page_no}",
                page,
            )
        link = f"/a-p-{product_id}?boutiqueId=1&merchantId=9"
        return {
            "name": self.rarely(f"Ütü {product_id}", None),
            "url": self.rarely(link, None, "/a-p-1", f"{link}&x=1", f"{link}\n"),
        }

    def ty_review(self):
        return {
            "commentTitle": self.pick(None, "Başlık"),
            "userFullName": self.rarely("D** K**", None),
            "commentDateISOtype": self.rarely(
                str(self.day()), f"{self.day()}T23:59:00", None, "dün"
            ),
            "comment": self.text(),
            "reviewLikeCount": self.pick(0, 12, None),
            "rate": self.pick(0, 1, 4),
            "sellerName": self.pick("Dükkan", None),
            "trusted": self.pick(True, False, None),
        }

    def az(self, listing_url, host, prefix):
        last_page = self.pick(1, 2, 3, None)
        for page_no in self.pick([1, 2, 3], [1, 2, 3], [1, 3], [1, 2, "03", 4]):
            anchors = "".join(
                f'<a class="{AzCrawl.ENTRY}" {self.az_entry(host, prefix)}>x</a>'
                for _ in range(2)
            )
            last_page_marker = (
                f'<span class="{AzCrawl.LAST_LISTING}"></span>'
                if page_no == last_page
                else ""
            )
            self.fetch(
                "listing",
                f"{listing_url}&page={page_no}",
                f"<!-- {anchors} -->{anchors}{last_page_marker}",
            )

    def az_entry(self, host, prefix):
        product_id = self.chance.randrange(7)
        last_page = self.pick(1, 2, 3)
        href = f"{self.pick('', '/')}dp/{product_id}?a=1&b=2"
        reviews_link = f"/rev/{product_id}?who=all"
        anchor = '<a class="a-link-emphasis a-text-bold"'
        self.fetch(
            "product",
            f"{host}/{href}",
            self.rarely(f'{anchor} href="{reviews_link}">', f"{anchor}>", None),
        )
        for page_no in range(1, last_page + 2):
            title = self.rarely(f"Ütü {product_id}", "")
            total_rating = self.rarely("5 üzerinden 4,3", "")
            header = f'<a data-hook="product-link">{title}</a><span class="a-size-medium a-color-base">{total_rating}</span>'
            pagination_bar = '<div id="cm_cr-pagination_bar">'
            footer = (
                pagination_bar
                if page_no < last_page
                else self.pick("", f'{pagination_bar}<li class="a-disabled a-last">')
            )
            body = header + "".join(self.az_review() for _ in range(3)) + footer
            self.fetch(
                "reviews",
                f"{prefix}{reviews_link}&sortBy=recent&pageNumber={page_no}",
                body,
            )
        return self.rarely(f'href="{escape(href)}"', "")

    def az_review(self):
        day = self.day()
        date_text = f"{day.day} {MONTHS[day.month - 1]}\u00a0{day.year}"
        dates = [
            f"Yurtiçinde {date_text} tarihinde",
            f" {date_text}",
            date_text.lower(),
            f"7 {date_text}",
            f"{date_text},",
            "",
        ]
        title_class = "a-size-base a-link-normal review-title a-color-base review-title-content a-text-bold"
        parts = [
            f'<a class="{title_class}">{self.pick("<span>Başlık</span>", "no span")}</a>',
            '<SPAN CLASS="x a-profile-name">Deniz</SPAN>',
            f'<span data-hook="review-date">{self.rarely(*dates)}</span>',
            f'<span class="a-size-base review-text review-text-content"> <span>{escape(self.text())}</span></span>',
            f'<span class="a-size-base a-color-tertiary cr-vote-text">{self.pick("Bir", 2)} kişi faydalı buldu</span>',
            f'<span class="a-icon-alt">{format_rating_cell("az", self.pick(1, 5))}</span>',
            '<span class="a-size-mini a-color-state a-text-bold">Onaylı alışveriş</span>',
            f'<a class="a-size-mini a-link-normal a-color-secondary">{self.pick("Renk: Gri", "😡oyut: 9", "Renk")}</a>',
        ]
        return f'<div class="a-section  celwidget">{"".join(self.rarely(part, "") for part in parts)}</div>'

    def n11(self, listing_url, host, prefix):
        items = (
            f'<li class="column wide">{self.n11_entry(host, prefix)}</li>'
            for _ in range(5)
        )
        self.fetch("listing", listing_url, "".join(items))

    def n11_entry(self, host, prefix):
        product_id = self.chance.randrange(7)
        href = f"{host}/urun/{product_id}?m={self.pick(1, 2)}"
        self.fetch(
            "product",
            href,
            f'<input id="productId" {"" if self.troubled() else f"value={product_id}"}>',
        )
        for page_no in (1, 2, 3):
            is_malformed = self.troubled() or page_no > 1
            page_count = (
                self.pick("", "iki", "٢")
                if is_malformed
                else self.pick(None, "0", "1", "\n02\u00a0")
            )
            page_count_html = (
                ""
                if page_count is None
                else f'<span class="pageCount">{page_count}</span>'
            )
            body = "".join(self.n11_review() for _ in range(3)) + page_count_html
            self.fetch(
                "reviews", f"{prefix}?page={page_no}&productId={product_id}", body
            )
        untitled_anchor = f'<a href="{href}">'
        return self.rarely(
            f'<a title=" Ütü {product_id}" href="{href}"></a>',
            "",
            untitled_anchor,
            f"<a></a>{untitled_anchor}",
        )

    def n11_review(self):
        date_text = (
            self.pick("31.02.2024", "3.1.2024", "")
            if self.troubled()
            else f"\n {self.day():%d.%m/%Y} 14:05"
        )
        class_attr = self.rarely(
            f'class=" rating  r{self.pick(20, 80)}"', "", 'class=""'
        )
        required = [
            f'<span class="userName">{self.pick("Deniz", "NE")}</span>',
            f'<div class="ratingCont"><span {class_attr}></div>',
        ]
        optional = [
            f'<span class="commentDate">{date_text}</span>',
            '<h5 class="commentTitle">Başlık</h5>',
            f"<em>{self.pick(0, 4)}</em>",
            f"<p>{escape(self.text())}<script>a('</p>')</script>",
        ]
        parts = [part for part in required if not self.troubled()] + [
            self.rarely(part, "") for part in optional
        ]
        return f"<li class=comment>{''.join(parts)}</li>"


def _make_stored_review(rng, run, position):
    def pick(*options):
        return rng.choice(options)

    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    source = run["source"]
    product_id = pick(0, 0, 0, 1, 2, 3, 4, 5)
    day = _FIRST_DAY - timedelta(days=pick(-400, -2, 0, 0, 0, 1, 7, 8, 40, 100))
    date_text_by_source = {
        "az": f"Dün {day.day} {MONTHS[day.month - 1]} {day.year}",
        "n11": f"{day:%d/%m/%Y}",
    }
    date_text = date_text_by_source.get(source, str(day))
    az_votes = [
        f"{number} kişi faydalı buldu" for number in ("Bir", "12", "1.204", "1.20")
    ]
    votes = az_votes if source == "az" else ["0", "3"]
    titles = [
        "Su Isıtıcı K1 2L Beyaz",
        "BEYAZ su-ISITICI 2l k1",
        "Su Isıtıcı K1 2L",
        "Ütü",
        "Ütü B2",
        "+ -",
    ]
    return {
        **dict(zip(LINEAGE_COLUMNS, (run["run_id"], *position), strict=True)),
        "source": source,
        "product_title": maybe_edge_case(
            titles[product_id], None, "NE", titles[product_id // 2 * 2]
        ),
        "comment_title": maybe_edge_case("Başlık", None, ""),
        "buyer_name": maybe_edge_case(pick("Deniz", "deniz"), None, "NE"),
        "date": maybe_edge_case(
            date_text,
            None,
            "",
            "0000-01-01",
            "1500-03-01",
            "2023-02-29",
            "31 Şubat 2023",
            f"{date_text}\n",
        ),
        "comment": maybe_edge_case(
            pick("Kargo ÇOK kötü", "kargo çok kötü", "ses iyi, çok iyi"),
            None,
            *EDGE_CASE_TEXTS,
        ),
        "votes_like": maybe_edge_case(
            pick(*votes), None, "NE", "1234567890", "3\n", "-1", "٣"
        ),
        "votes_dislike": pick("0", "1", "5", "n/a", None),
        "rating": maybe_edge_case(
            format_rating_cell(source, pick(1, 2, 3, 4, 5)),
            None,
            "NE",
            "",
            "4",
            "4\n",
            format_rating_cell(source, 0),
        ),
        "buyer_age": pick("7", "34", "120", "121", "-6", "NE", None, "x"),
        "seller": pick("Dükkan", "Dükkan", "dükkan", " ", "NE", "n/a", None),
        "verification": pick("true", "false", "True", "Onaylı alışveriş", "NE", None),
        "color": pick("GRİ", " Gri ", "gri\u00a0", " ", "", "NE", "ne", None),
        "buyer_location": pick("Kent", "unknown", "", None),
        "total_rating": pick("3.5", "2.5", "4.35", "5 üzerinden 4,3", "n/a", None),
        "product_url": maybe_edge_case(
            f"https://{source}.example/p{product_id}{pick('', '?m=1', '?m=2?x')}",
            None,
            "",
            "?x",
        ),
    }


def _make_sheet_rows(rng):
    def make_record():
        cells = [rng.choice([None, "True", *EDGE_CASE_TEXTS]) for _ in CELL_COLUMNS]
        cells[7] = rng.choice(
            [
                "['rating', 'r80']",
                "['rating']",
                "[]",
                "[rating]",
                "['a', 'b'] ",
                None,
                "4",
            ]
        )
        cells[10] = rng.choice(["True", "False", "TRUE", None])
        return cells

    rows = []
    header_variants = [
        HEADERS,
        HEADERS,
        HEADERS,
        HEADERS[::-1],
        [*HEADERS, None],
        [None, *HEADERS[1:]],
        None,
        "absent",
    ]
    for sheet_id, header in enumerate(header_variants):
        leading_rows = [
            header,
            HEADERS,
            None,
            [],
            [None] * 15,
            [None] * 3,
            ["a"],
            [*make_record(), "x"],
            [""] * 15,
        ]
        for row_no, cells in enumerate(
            leading_rows + [make_record() for _ in range(12)], 1
        ):
            row = {
                "sheet_id": sheet_id,
                "row_no": row_no,
                "source": "hb" if sheet_id == 2 else "n11",
                "cells": cells,
            }
            rows += [] if cells == "absent" else [row] * rng.choice([1, 1, 2])
    return rows


_EDGE_CASE_PAGES = [
    None,
    "",
    "<HTML LANG=tr><title></title><div class='x ad'></div><nav><a>no link</a><a href=x></nav><footer>",
    "<p>one<p><b>two<br></p> &amp; three<!-- <p>no</p> --><script>'<p>'</script></i></p><p></p>",
    "<html lang><article></article><article><h1>second</h1></article><h1>outside</h1><div class=ads>no</div>",
    "<title> a &lt; b </title><nav><div><a href='/x?a=1&amp;b=>'></div></nav><article><h1>a<style>b</style>c",
]


def generate_edge_case_tables(seed, sites=SITES):
    """Return rows by table name, including runs with and without injected faults, and edge-case checkpoints."""
    rng, run_ids = random.Random(seed), count(1)
    crawler = _FakeCrawler(rng)
    feeds, runs, checkpoints, reviews = [], [], [], []
    for feed_id in range(16):
        site = sites[feed_id % 4]
        source = site["source"]
        listing_url = f"https://{source}.example/s?q=%C3%{feed_id}"
        feeds.append({"feed_id": feed_id, "source": source, "listing_url": listing_url})
        run_date = _FIRST_DAY
        committed_indexes = [(), (0, 2), (0, 1), ()][feed_id // 4]
        for run_index in range(6 if feed_id < 12 else 0):
            run_date += timedelta(days=rng.choice([0, 1, 2, 3]))
            run = {
                "run_id": next(run_ids),
                "feed_id": feed_id,
                "source": source,
                "run_date": run_date,
            }
            if run_index < 5 or rng.random() < 0.7:
                runs.append(run)
                positions = {
                    tuple(rng.choice([1, 2, 10]) for _ in LINEAGE_COLUMNS[1:])
                    for _ in range(40)
                }
                reviews += [
                    _make_stored_review(rng, run, position)
                    for position in sorted(positions)
                ]
            if run_index in committed_indexes:
                cutoff = rng.choice(
                    [str(run_date)] * 6
                    + [
                        "2023-12-01",
                        "2024-01-01",
                        "",
                        None,
                        f"{run_date} ",
                        "2023-13-01",
                    ]
                )
                checkpoints += [{**run, "cutoff": cutoff}] * rng.choice([1, 2])
            if run_index > 0:
                crawler.crawl(
                    run, site, listing_url, trouble=rng.choice([0, 0, 0, 0.02, 0.2])
                )
    rng.shuffle(crawler.captures)
    return {
        "sites": sites,
        "feeds": feeds,
        "runs": runs,
        "checkpoints": checkpoints,
        "captures": crawler.captures,
        "reviews": reviews,
        "sheet_rows": _make_sheet_rows(rng),
        "pages": [
            {"page_id": -i, "url": "https://web.example", "html": html}
            for i, html in enumerate(_EDGE_CASE_PAGES, 1)
        ],
    }
