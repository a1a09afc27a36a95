"""Test that an incremental crawl prunes old reviews but still finds all new and invalid ones."""

from shelftalk.collection.crawl import IncrementalCrawl
from shelftalk.collection.policy import LOSSLESS, STANDARD
from shelftalk.sources.dataset import Dataset
from tests.support.builders import make_hb_feed, make_hb_page


def make_recent_crawl(spark, data_dir, cutoff, *runs):
    tables = make_hb_feed(
        data_dir, *runs, checkpoints=[{"run_id": 0, "feed_id": 1, "cutoff": cutoff}]
    )
    return IncrementalCrawl(Dataset(spark, tables.path), ["hb"])


def found(crawl, policy=STANDARD):
    return sorted(
        (row.run_id, row.pos, row.review_date.day)
        for row in crawl.new_reviews(policy).collect()
    )


def test_old_reviews_are_validated_but_not_written(spark, tmp_path):
    # January 99 is a deliberately invalid date.
    crawl = make_recent_crawl(
        spark,
        tmp_path,
        "2024-01-05",
        (10, [make_hb_page(8, 4, 7, 3, 2), make_hb_page(1, 99)]),
    )
    assert found(crawl) == [(1, 0, 8)]
    assert found(crawl, LOSSLESS) == [(1, 0, 8), (1, 2, 7)]
    assert [(row.pos, row.reason) for row in crawl.rejects().collect()] == [
        (1, "undated")
    ]
    assert sum(len(page.reviews or []) for page in crawl._parsed.collect()) == 3


def test_older_reviews_count_as_new_after_run_rewinds_cutoff(spark, tmp_path):
    crawl = make_recent_crawl(
        spark, tmp_path, "2024-01-20", (5, [make_hb_page(4)]), (9, [make_hb_page(8, 4)])
    )
    assert found(crawl) == [(2, 0, 8)]
