"""Test iterative and approximate jobs against exact results computed in plain Python."""

import pytest

from shelftalk.plans.ratings import buyers, matching, sellers
from shelftalk.plans.store.maintenance import store_compact
from tests.support.builders import review, make_reviews_df
from tests.support.cells import (
    parse_date_cell,
    grouped,
    has_value,
    get_latest_reviews,
    mean,
    product,
    stars_of,
    stored,
    tokenize_cell,
)
from tests.support.tables import assert_rows_equal, collect_rows


def get_rows_with_month(tables):
    rows = (
        row | {"day": parse_date_cell(row["source"], row["date"])}
        for row in stored(tables.rows)
    )
    return [
        row | {"month": row["day"].isoformat()[:7] if row["day"] else "undated"}
        for row in rows
    ]


def test_product_families(spark, tables):
    products = grouped(
        [row for row in stored(tables.rows) if row["product_url"] is not None], product
    )
    titles_by_product = {
        key: {frozenset(tokenize_cell(row["product_title"])) for row in rows}
        - {frozenset()}
        for key, rows in products.items()
    }
    title_index = grouped(
        [(title, key) for key in titles_by_product for title in titles_by_product[key]],
        lambda pair: pair[0],
    )
    expected = []
    for key in products:
        family, size = {key}, 0
        while size < len(family):
            size = len(family)
            family |= {
                neighbor
                for member in family
                for title in titles_by_product[member]
                for _, neighbor in title_index[title]
            }
        key_fields = dict(
            zip(
                ("source", "product_key", "family_source", "family_key"),
                key + min(family),
                strict=True,
            )
        )
        expected.append(
            key_fields
            | {"family_size": size, "site_count": len({source for source, _ in family})}
        )
    assert_rows_equal(matching.product_families(spark, tables.path), expected)


def test_untitled_products_form_singleton_families(spark):
    reviews = [
        review("a", product_title=None),
        review("b", product_title="NE"),
        review("c", product_title="+"),
    ]
    assert [
        row.family_size
        for row in matching.group_product_families(
            make_reviews_df(spark, reviews)
        ).collect()
    ] == [1, 1, 1]


def test_seller_adjusted_rating(spark, tables):
    ratings = [
        {"product": product(row), "seller": row["seller"], "stars": stars_of(row)}
        for row in get_latest_reviews(stored(tables.rows)).values()
        if stars_of(row) and row["product_url"] is not None and has_value(row["seller"])
    ]
    global_mean = mean(rating["stars"] for rating in ratings)

    def estimate_effects(factor, other_factor, other_effects):
        return {
            key: sum(
                rating["stars"]
                - global_mean
                - other_effects.get(rating[other_factor], 0)
                for rating in group
            )
            / (len(group) + 5)
            for key, group in grouped(ratings, lambda rating: rating[factor]).items()
        }

    seller_effects = {}
    for _ in range(10):
        product_effects = estimate_effects("product", "seller", seller_effects)
        seller_effects = estimate_effects("seller", "product", product_effects)
    expected = [
        {
            "source": key[0],
            "product_key": key[1],
            "rated_count": len(group),
            "seller_count": len({rating["seller"] for rating in group}),
            "mean_stars": mean(rating["stars"] for rating in group),
            "adjusted_stars": global_mean + product_effects[key],
        }
        for key, group in grouped(ratings, lambda rating: rating["product"]).items()
    ]
    assert_rows_equal(sellers.seller_adjusted_rating(spark, tables.path), expected)


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    rows = [row for row in get_rows_with_month(tables) if row["day"]]
    groups = grouped(rows, lambda row: (row["source"], row["month"]))
    groups |= grouped(rows, lambda row: (row["source"], "all"))
    actual = collect_rows(buyers.approx_distinct_counts(spark, tables.path))
    assert sorted((row["source"], row["review_month"]) for row in actual) == sorted(
        groups
    )
    for estimate in actual:
        group = groups[estimate["source"], estimate["review_month"]]
        buyer_names = {
            row["buyer_name"] for row in group if has_value(row["buyer_name"])
        }
        products = {product(row) for row in group if row["product_url"] is not None}
        assert estimate["review_count"] == len(group)
        assert estimate["buyer_estimate"] == pytest.approx(
            len(buyer_names), rel=0.05, abs=2
        )
        assert estimate["product_estimate"] == pytest.approx(
            len(products), rel=0.05, abs=2
        )


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, tables):
    run_dates = {run["run_id"]: run["run_date"] for run in tables.rows["runs"]}
    rows = [
        row | {"run_date": run_dates[row["run_id"]]}
        for row in get_rows_with_month(tables)
        if row["day"]
    ]
    groups = grouped(rows, lambda row: (row["source"], row["run_date"].year))
    actual = collect_rows(buyers.approx_collection_delay(spark, tables.path))
    assert len(actual) == len(groups)
    for estimate in actual:
        delays = sorted(
            (row["run_date"] - row["day"]).days
            for row in groups[estimate["source"], estimate["run_year"]]
        )
        size = len(delays)
        assert estimate["review_count"] == size
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            acceptable_delays = {
                delay
                for rank, delay in enumerate(delays, 1)
                if abs(rank - quantile * size) <= 0.005 * size + 1
            }
            assert estimate[column] in acceptable_delays


def test_compaction_reports_stats_by_site_and_month(spark, tables):
    expected = [
        {
            "source": source,
            "review_month": month,
            "review_count": len(rows),
            "run_count": len({row["run_id"] for row in rows}),
            "comment_chars": sum(len(row["comment"] or "") for row in rows),
            "file_count": 1,
        }
        for (source, month), rows in grouped(
            get_rows_with_month(tables), lambda row: (row["source"], row["month"])
        ).items()
    ]
    assert_rows_equal(store_compact(spark, tables.path), expected)
