"""Entity resolution: match products across URLs and sites by their title tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.functions.cells import given
from shelftalk.functions.text import word_set
from shelftalk.operators.components import connected_components
from shelftalk.operators.joins import lookup_join, salted_join
from shelftalk.operators.similarity import find_similar_sets
from shelftalk.records import (
    distinct_reviews,
    filter_with_product,
    get_latest_product_titles,
    select_with_derived,
)
from shelftalk.schemas import PRODUCT_KEY
from shelftalk.sites import SITE_CODES
from shelftalk.sources.store import read_committed_reviews
from shelftalk.workspace import materialize


def _get_latest_normalized_titles(reviews: DataFrame) -> DataFrame:
    """Return the token set of each product's latest title as ``name``, dropping titles with no tokens."""
    normalized = get_latest_product_titles(reviews).select(
        *PRODUCT_KEY, word_set(F.col("title")).alias("name")
    )
    return normalized.filter(F.col("name") != "")


def compare_ratings_across_sites(reviews: DataFrame) -> DataFrame:
    """Compute overall and per-site ratings for models sold on multiple sites under the same normalized title."""
    product_totals = (
        distinct_reviews(filter_with_product(reviews), *PRODUCT_KEY, "stars")
        .groupBy(*PRODUCT_KEY)
        .agg(F.count("stars").alias("ratings"), F.sum("stars").alias("star_sum"))
    )
    conditions = {
        "mean_stars": F.lit(True),
        **{f"{code}_mean": F.col("source") == code for code in SITE_CODES},
    }
    mean_exprs = (
        F.try_divide(
            F.sum(F.when(condition, F.col("star_sum"))),
            F.sum(F.when(condition, F.col("ratings"))),
        ).alias(name)
        for name, condition in conditions.items()
    )
    return (
        _get_latest_normalized_titles(reviews)
        .join(product_totals, PRODUCT_KEY)
        .groupBy(F.col("name").alias("model_key"))
        .agg(
            F.count_distinct("source").alias("site_count"),
            F.count("*").alias("product_count"),
            F.sum("ratings").alias("rated_count"),
            *mean_exprs,
        )
        .filter(F.col("site_count") > 1)
    )


def cross_site_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's ratings across marketplaces, with one column per site."""
    return compare_ratings_across_sites(read_committed_reviews(spark, data_dir))


def match_products(reviews: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return cross-site product pairs whose title tokens have a Jaccard similarity of at least ``threshold``.

    Similarity is computed on distinct normalized titles. Matches are expanded back to products with both title
    and site as join keys, so the expanded pairs need no further filtering.
    """
    products = materialize(_get_latest_normalized_titles(reviews), "product-names")
    distinct_titles = products.groupBy("name").agg(
        F.collect_set("source").alias("sides")
    )
    symmetric_pairs = F.stack(F.lit(2), "name_a", "name_b", "name_b", "name_a").alias(
        "name_a", "name_b"
    )
    title_matches = (
        find_similar_sets(distinct_titles, threshold, SITE_CODES)
        .select(symmetric_pairs, "similarity")
        .union(distinct_titles.select("name", "name", F.lit(1.0)))
    )
    target_sites = F.filter(
        F.lit(list(SITE_CODES)), lambda code: code > F.col("source_a")
    )
    candidates = lookup_join(
        products.toDF("source_a", "product_key_a", "name_a"), title_matches, ["name_a"]
    ).withColumn("source_b", F.explode(target_sites))
    return salted_join(
        candidates,
        products.toDF("source_b", "product_key_b", "name_b"),
        ["name_b", "source_b"],
    ).select("source_a", "product_key_a", "source_b", "product_key_b", "similarity")


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match products across sites by title, so their reviews can be read together."""
    return match_products(read_committed_reviews(spark, data_dir))


def group_product_families(reviews: DataFrame) -> DataFrame:
    """Cluster products that ever shared a normalized title, directly or transitively through renames.

    A family is identified by its smallest product key. Graph nodes are titles rather than products, and only
    renamed products add edges, so a title shared by many products costs no more than any other.
    """
    raw_titles = select_with_derived(
        filter_with_product(reviews), *PRODUCT_KEY, "product_title"
    ).distinct()
    normalized_title = F.nullif(word_set(given(F.col("product_title"))), F.lit(""))
    titles = materialize(
        raw_titles.select(*PRODUCT_KEY, normalized_title.alias("name")), "product-names"
    )
    product_nodes = titles.groupBy(*PRODUCT_KEY).agg(F.min("name").alias("node"))
    rename_edges = (
        lookup_join(titles, product_nodes, PRODUCT_KEY)
        .filter(F.col("name") != F.col("node"))
        .select("node", "name")
    )
    # Normalized titles never contain a colon, so the fallback ID puts an untitled product in its own family.
    family_id = F.coalesce("label", "node", F.concat_ws(":", *PRODUCT_KEY))
    components = connected_components(rename_edges.toDF("a", "b"))
    labelled_products = lookup_join(product_nodes, components, ["node"], "left")
    members = materialize(
        labelled_products.select(*PRODUCT_KEY, family_id.alias("family")), "members"
    )
    first_member = F.min(F.struct(*PRODUCT_KEY))
    families = members.groupBy("family").agg(
        first_member["source"].alias("family_source"),
        first_member["product_key"].alias("family_key"),
        F.count("*").alias("family_size"),
        F.count_distinct("source").alias("site_count"),
    )
    return lookup_join(members, families, ["family"]).drop("family")


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families linked by shared titles across sites, relistings and renames."""
    return group_product_families(read_committed_reviews(spark, data_dir))
