"""Reports on the pages, products and reviews captured by pending runs, and on listing changes between runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftalk.collection.crawl import Catalog, Crawl
from shelftalk.collection.walk import listing_block_id
from shelftalk.operators.groups import first_per_key
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ordering import with_prefix_sum
from shelftalk.records import product_key
from shelftalk.schemas import DATED_REVIEW_COLUMNS, ENTRY, REVIEW_PAGE_KEY, VARIANT_KEY
from shelftalk.sites import az, per_site, ty
from shelftalk.sources.dataset import Dataset
from shelftalk.sources.tables import publish
from shelftalk.workspace import materialize

_POSITION_COLUMNS = ["listing_page", "product_pos", "variant_pos"]


def listing_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages each pending run needs, with their responses, to show where a listing failed."""
    pages_df = Catalog(Dataset(spark, data_dir)).listing_pages
    return pages_df.select(
        "run_id", "listing_page", "feed_id", "source", "url", "capture_id", "usable"
    )


def _select_hb_variants(catalog: Catalog) -> DataFrame:
    rating = F.col("total_rating").try_cast("double").alias("total_rating")
    return catalog.products.select(
        *VARIANT_KEY, F.col("link").alias("sku"), "color", "review_count", rating
    )


def hb_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variants in the hb listings, with colour, review count and the site's rating."""
    return _select_hb_variants(Catalog(Dataset(spark, data_dir), ["hb"]))


def az_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries in the paginated az listings, with the review URL from their product pages."""
    products_df = Catalog(Dataset(spark, data_dir), ["az"]).products
    return products_df.select(
        *ENTRY, "product_url", az.reviews_url(F.col("review_ref")).alias("reviews_url")
    )


def n11_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the n11 listing entries, with the product ids and review page counts parsed from their pages."""
    products_df = Catalog(Dataset(spark, data_dir), ["n11"]).products
    product_id = F.col("review_ref").alias("product_id")
    return products_df.select(
        *ENTRY, "product_title", "product_url", product_id, "page_count"
    )


def ty_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ty listing entries, with the ids extracted from their URLs and their review page counts."""
    product_id, merchant_id = ty.extract_url_ids(F.col("link"))
    return Catalog(Dataset(spark, data_dir), ["ty"]).products.select(
        *ENTRY,
        "product_title",
        "product_url",
        product_id.alias("product_id"),
        merchant_id.alias("merchant_id"),
        F.col("page_count").alias("total_pages"),
    )


def review_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review pages each listed product needs, with their responses, to show what to refetch."""
    pages_df = Crawl(Dataset(spark, data_dir)).review_pages()
    return pages_df.select(*REVIEW_PAGE_KEY, "source", "url", "capture_id", "usable")


def union_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every review, old or new, that the pending runs captured on any site, in the common review schema."""
    return Crawl(Dataset(spark, data_dir)).reviews().select(*DATED_REVIEW_COLUMNS)


def reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per pending run, the listing entries that have reviews and those that are skipped."""
    catalog = Catalog(Dataset(spark, data_dir))
    counts_df = (
        catalog.products.filter(F.col("variant_pos") == 0)
        .groupBy("run_id")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_if(per_site(lambda site: site.has_reviews())).alias("reviewed"),
        )
    )
    return (
        catalog.runs.select("run_id", "feed_id", "source")
        .join(counts_df, "run_id", "left")
        .fillna(0)
        .withColumn("skipped", F.col("entry_count") - F.col("reviewed"))
    )


def _get_listing_positions(products: DataFrame) -> DataFrame:
    """Return each distinct item's position in its run's listing. Items are identified by product key, or else by SKU."""
    items_df = products.select(
        "feed_id", *VARIANT_KEY, F.coalesce(product_key(), "link").alias("item")
    ).dropna(subset="item")
    ranked_df = with_prefix_sum(
        first_per_key(items_df, ["run_id", "item"], _POSITION_COLUMNS),
        "items_before",
        F.lit(1),
        keys=["run_id"],
        block=listing_block_id(),
        order=_POSITION_COLUMNS,
    )
    return ranked_df.select(
        "feed_id",
        "run_id",
        "item",
        (F.col("items_before") + 1).cast("int").alias("place"),
    )


def compare_listings(products: DataFrame) -> DataFrame:
    """Compare each item's listing position with its position in the feed's previous non-empty run."""
    positions_df = materialize(_get_listing_positions(products), "places")
    run_pairs_df = (
        positions_df.select("feed_id", "run_id")
        .distinct()
        .withColumn(
            "previous_run_id",
            F.lag("run_id").over(Window.partitionBy("feed_id").orderBy("run_id")),
        )
        .dropna()
    )
    current_df = lookup_join(positions_df, run_pairs_df, ["feed_id", "run_id"])
    renamed_df = positions_df.withColumnsRenamed(
        {"run_id": "previous_run_id", "place": "previous_place"}
    )
    previous_df = lookup_join(renamed_df, run_pairs_df, ["feed_id", "previous_run_id"])
    position = F.col("place")
    previous_position = F.col("previous_place")
    movement = (
        F.when(previous_position.isNull(), "entered")
        .when(position.isNull(), "left")
        .when(position < previous_position, "up")
        .when(position > previous_position, "down")
        .otherwise("same")
    )
    return current_df.join(
        previous_df, ["run_id", "item", "feed_id", "previous_run_id"], "full"
    ).withColumn("movement", movement)


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which products enter, leave or move in each feed's listing from one run to the next."""
    return compare_listings(Catalog(Dataset(spark, data_dir)).products)


def build_variant_history(variants_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each SKU's colour, review count and rating across a feed's runs."""
    tracked_cols = ["color", "review_count", "total_rating"]
    observations_df = first_per_key(
        variants_df.dropna(subset="sku"), ["run_id", "sku"], _POSITION_COLUMNS
    )
    # A SKU has at most one observation per run, so each window partition is bounded by the feed's run count.
    sku_window = Window.partitionBy("feed_id", "sku").orderBy("run_id")
    unbounded_window = sku_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = F.struct(*tracked_cols)
    version_starts_df = (
        lookup_join(
            observations_df, runs.select("run_id", "feed_id", "run_date"), ["run_id"]
        )
        .withColumn("sighting_no", F.row_number().over(sku_window))
        .withColumn("all_sightings", F.count("*").over(unbounded_window))
        .withColumn(
            "changed",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(sku_window)),
        )
        .filter("changed")
    )
    next_version_start = F.coalesce(
        F.lead("sighting_no").over(sku_window), F.col("all_sightings") + 1
    )
    return version_starts_df.select(
        "feed_id",
        "sku",
        F.row_number().over(sku_window).alias("version_no"),
        *tracked_cols,
        F.col("run_id").alias("first_run_id"),
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(sku_window).alias("valid_to"),
        (next_version_start - F.col("sighting_no")).alias("sightings"),
    )


def product_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the versioned history of each hb variant's colour, review count and rating."""
    catalog = Catalog(Dataset(spark, data_dir), ["hb"])
    return publish(
        build_variant_history(_select_hb_variants(catalog), catalog.runs),
        "product-history",
        output_dir,
    )
