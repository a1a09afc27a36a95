"""Test the collection jobs against a sequential reference that processes one run, page and review at a time."""

from itertools import groupby, pairwise

import pytest

from shelftalk.plans.collection import audits, catalog, ingestion
from shelftalk.plans.ratings.products import rating_refresh
from shelftalk.plans.store.maintenance import review_upsert
from shelftalk.plans.streams.backfills import ingest_stream
from tests.support.cells import (
    grouped,
    identity,
    get_latest_reviews,
    lineage,
    mean,
    product,
    stars_of,
    stored,
)
from tests.support.sequential import SequentialCollection
from tests.support.tables import assert_rows_equal

SOURCES = ["hb", "az", "n11", "ty"]


def entry(row):
    return row["run_id"], row["listing_page"], row["product_pos"]


@pytest.mark.parametrize("source", SOURCES)
def test_site_ingest_appends_new_reviews(spark, tables, source):
    job = getattr(ingestion, f"{source}_ingest")
    assert_rows_equal(job(spark, tables.path), tables.collection().rows("kept", source))


def test_lossless_ingest(spark, tables):
    assert_rows_equal(
        ingestion.ingest_lossless(spark, tables.path),
        tables.collection(lossless=True).rows("kept"),
    )


def test_ingest_allow_rejects(spark, tables):
    expected = tables.collection(allow_rejects=True).rows("kept")
    assert_rows_equal(ingestion.ingest_allow_rejects(spark, tables.path), expected)


def test_streaming_ingest_matches_batch_ingest(spark, tables):
    assert_rows_equal(
        ingest_stream(spark, tables.path), tables.collection().rows("kept")
    )


def test_restart_does_not_lose_or_duplicate_rows(spark, tables):
    expected = stored(tables.rows) + tables.collection().rows("kept")
    assert_rows_equal(ingestion.ingest_restart(spark, tables.path), expected)


def expected_feed_reports(table_rows, collection):
    feed_id_by_run = {run["run_id"]: run["feed_id"] for run in table_rows["runs"]}
    stored_by_feed = grouped(
        stored(table_rows), lambda row: feed_id_by_run[row["run_id"]]
    )
    for feed in table_rows["feeds"]:
        visits = collection.visits_by_feed().get(feed["feed_id"], [])
        review_dates = [
            review["review_date"] for visit in visits for review in visit.kept
        ]
        rows_before = len(stored_by_feed.get(feed["feed_id"], []))
        yield feed | {
            "runs_committed": sum(visit.succeeds for visit in visits),
            "runs_failed": sum(not visit.succeeds for visit in visits),
            "rows_before": rows_before,
            "rows_added": len(review_dates),
            "rows_after": rows_before + len(review_dates),
            "rows_stored": rows_before + len(review_dates),
            "first_review_date": min(review_dates, default=None),
            "last_review_date": max(review_dates, default=None),
            "cutoff": collection.cutoffs[feed["feed_id"]],
        }


def test_all_sites_report(spark, tables):
    assert_rows_equal(
        ingestion.ingest_all_sites(spark, tables.path),
        expected_feed_reports(tables.rows, tables.collection()),
    )


def test_first_load_ignores_existing_store(spark, tables):
    table_rows = tables.rows | {"checkpoints": []}
    assert_rows_equal(
        ingestion.ingest_first_load(spark, tables.path),
        expected_feed_reports(table_rows, SequentialCollection(table_rows)),
    )


def test_rejects(spark, tables):
    expected = [
        visit.ids
        | {
            "url": url,
            "pos": pos,
            "reason": reason,
            "fails_run": reason not in ("bad_link", "undated"),
        }
        for visit in tables.collection().visits
        for (url, pos), reason in visit.problems.items()
    ]
    assert_rows_equal(ingestion.ingest_rejects(spark, tables.path), expected)


def test_dry_run_reports_cutoff_per_run(spark, tables):
    expected = [visit.run | vars(visit) for visit in tables.collection().visits]
    assert_rows_equal(ingestion.cutoff_advance(spark, tables.path), expected)


@pytest.mark.parametrize("source", SOURCES)
def test_products(spark, tables, source):
    job = getattr(catalog, f"{source}_products")
    assert_rows_equal(
        job(spark, tables.path), tables.collection().rows("products", source)
    )


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (catalog.listing_page_plan, "listing_pages"),
        (catalog.review_page_plan, "review_pages"),
        (catalog.union_reviews, "reviews"),
    ],
)
def test_page_plans_and_union_reviews(spark, tables, job, rows):
    assert_rows_equal(job(spark, tables.path), tables.collection().rows(rows))


def test_reviewed_products(spark, tables):
    def is_reviewed(row):
        declared_count = row.get("review_count") or row.get("total_pages") or 0
        return (
            declared_count > 0
            or row.get("reviews_url") is not None
            or row.get("page_count") is not None
        )

    expected = []
    for visit in tables.collection().visits:
        flags = list({entry(row): is_reviewed(row) for row in visit.products}.values())
        expected.append(
            visit.ids
            | {
                "entry_count": len(flags),
                "reviewed": sum(flags),
                "skipped": flags.count(False),
            }
        )
    assert_rows_equal(catalog.reviewed_products(spark, tables.path), expected)


def test_listing_changes(spark, tables):
    def get_item_ranks(visit):
        items = (
            row["sku"] if "sku" in row else product(row)[1] for row in visit.products
        )
        return {
            item: rank
            for rank, item in enumerate(
                dict.fromkeys(item for item in items if item is not None), 1
            )
        }

    def classify_movement(rank, previous_rank):
        if rank is None or previous_rank is None:
            return "left" if rank is None else "entered"
        return (
            "same"
            if rank == previous_rank
            else "up" if rank < previous_rank else "down"
        )

    expected = []
    for visits in tables.collection().visits_by_feed().values():
        for previous_visit, current_visit in pairwise(filter(get_item_ranks, visits)):
            previous_ranks = get_item_ranks(previous_visit)
            current_ranks = get_item_ranks(current_visit)
            for item in previous_ranks | current_ranks:
                change = {
                    "item": item,
                    "place": current_ranks.get(item),
                    "previous_place": previous_ranks.get(item),
                }
                change["movement"] = classify_movement(
                    current_ranks.get(item), previous_ranks.get(item)
                )
                change["previous_run_id"] = previous_visit.run["run_id"]
                expected.append(current_visit.ids | change)
    assert_rows_equal(catalog.listing_changes(spark, tables.path), expected)


def test_product_history(spark, tables):
    run_dates = {run["run_id"]: run["run_date"] for run in tables.rows["runs"]}
    variants = [
        row
        for row in tables.collection().rows("products", "hb")
        if row["sku"] is not None
    ]
    snapshots = [
        rows[0]
        for rows in grouped(variants, lambda row: (row["run_id"], row["sku"])).values()
    ]
    expected = []
    for rows in grouped(snapshots, lambda row: (row["feed_id"], row["sku"])).values():
        version_groups = groupby(
            rows, lambda row: (row["color"], row["review_count"], row["total_rating"])
        )
        versions = [list(group) for _, group in version_groups]
        start_dates = [run_dates[version[0]["run_id"]] for version in versions] + [None]
        for i, version in enumerate(versions):
            validity = {
                "valid_from": start_dates[i],
                "valid_to": start_dates[i + 1],
                "sightings": len(version),
            }
            expected.append(
                version[0]
                | validity
                | {"version_no": i + 1, "first_run_id": version[0]["run_id"]}
            )
    assert_rows_equal(catalog.product_history(spark, tables.path), expected)


def test_review_count_reconcile(spark, tables):
    reviews_by_entry = grouped(tables.collection().rows("reviews", "hb"), entry)
    expected = []
    for key, variants in grouped(
        tables.collection().rows("products", "hb"), entry
    ).items():
        reviews = reviews_by_entry.get(key, [])
        declared_count = variants[0]["review_count"]
        distinct_count = len(get_latest_reviews(reviews))
        counts = {
            "variant_count": len(variants),
            "declared": declared_count,
            "occurrences": len(reviews),
            "found": distinct_count,
        }
        status = (
            "match"
            if distinct_count == declared_count
            else "short" if distinct_count < declared_count else "over"
        )
        expected.append(variants[0] | counts | {"verdict": status})
    assert_rows_equal(audits.review_count_reconcile(spark, tables.path), expected)


def test_missed_reviews(spark, tables):
    default_collection = tables.collection()
    ingested_keys = {
        (row["feed_id"], identity(row)) for row in default_collection.rows("kept")
    }
    parsed_lineage_keys = set(map(lineage, default_collection.rows("reviews")))
    cutoffs = {visit.run["run_id"]: visit.cutoff for visit in default_collection.visits}

    def get_miss_cause(row):
        if lineage(row) not in parsed_lineage_keys:
            return "skipped_page"
        return (
            "past_cutoff"
            if row["review_date"] <= cutoffs[row["run_id"]]
            else "below_old"
        )

    lossless_rows = tables.collection(lossless=True).rows("kept")
    expected = [
        row | {"cause": get_miss_cause(row)}
        for row in lossless_rows
        if (row["feed_id"], identity(row)) not in ingested_keys
    ]
    assert_rows_equal(audits.missed_reviews(spark, tables.path), expected)


def test_late_reviews(spark, tables):
    collection = tables.collection()
    stored_by_key = get_latest_reviews(stored(tables.rows))
    late_by_key = {}
    for row in sorted(collection.rows("reviews"), key=lineage):
        cutoff = collection.given_cutoffs[row["feed_id"]]
        if (
            row["review_date"]
            and row["review_date"] <= cutoff
            and identity(row) not in stored_by_key
        ):
            derived_fields = {
                "product_key": product(row)[1],
                "days_behind": (cutoff - row["review_date"]).days,
            }
            late_by_key.setdefault(identity(row), row | derived_fields)
    assert_rows_equal(audits.late_reviews(spark, tables.path), late_by_key.values())


def test_fetch_yield(spark, tables):
    captures_by_run = grouped(tables.rows["captures"], lambda row: row["run_id"])
    expected = []
    for visit in tables.collection(allow_rejects=True).visits:
        attempts = captures_by_run.get(visit.run["run_id"], [])
        urls = {row["url"] for row in attempts if row["kind"] == "reviews"}
        counts = {
            "attempts": len({row["capture_id"] for row in attempts}),
            "review_urls": len(urls),
            "needed_urls": len(urls & {page["url"] for page in visit.review_pages}),
            "useful_urls": len(urls & {review["url"] for review in visit.kept}),
            "new_reviews": len(visit.kept),
        }
        expected.append(visit.ids | counts)
    assert_rows_equal(audits.fetch_yield(spark, tables.path), expected)


def test_review_upsert(spark, tables):
    target = {
        key: row | {"action": "unchanged"}
        for key, row in get_latest_reviews(stored(tables.rows)).items()
    }
    for key, row in get_latest_reviews(tables.collection().rows("reviews")).items():
        updates = {
            column: row[column] for column in ("votes_like", "votes_dislike", "rating")
        }
        if key not in target:
            target[key] = row | {"action": "inserted"}
        elif target[key] | updates != target[key]:
            target[key] |= updates | {"action": "updated"}
    assert_rows_equal(review_upsert(spark, tables.path), target.values())


def test_rating_refresh_matches_full_recompute(spark, tables):
    new_reviews = tables.collection().rows("kept")
    affected_products = set(map(product, new_reviews))
    reviews_before = grouped(get_latest_reviews(stored(tables.rows)).values(), product)
    reviews_after = grouped(
        get_latest_reviews(stored(tables.rows) + new_reviews).values(), product
    )
    expected = [
        {
            "source": key[0],
            "product_key": key[1],
            "touched": key in affected_products,
            "count_before": len(reviews_before.get(key, [])),
            "review_count": len(reviews),
            "mean_stars": mean(map(stars_of, reviews)),
        }
        for key, reviews in reviews_after.items()
        if key[1] is not None
    ]
    assert_rows_equal(rating_refresh(spark, tables.path), expected)
