"""Export reviews to CSV and import them from legacy spreadsheets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.collection.ingest import ingest
from shelftalk.operators.joins import lookup_join
from shelftalk.schemas import LINEAGE_KEY, RECORD_COLUMNS
from shelftalk.sources.csv_export import (
    append_csv,
    read_csv,
    read_deliveries,
    read_headers,
    initialize_site_exports,
    write_csv,
)
from shelftalk.sources.dataset import Dataset, open_with_writable_store
from shelftalk.sources.row_numbers import SiteRowNumbers
from shelftalk.sources.sheets import (
    IMPORTED,
    backfill_sheets,
    classify_rows,
    import_sheets,
    is_imported,
    sheet_origin,
    with_record_columns,
    with_stored_flag,
)
from shelftalk.workspace import generate_output_path

FIRST_DELIVERY_BEFORE = date(2024, 6, 1)


def store_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each site's stored reviews as sorted CSV files and return their contents."""
    output_path = output_dir or generate_output_path(spark, "export")
    write_csv(Dataset(spark, data_dir).store.reviews(), output_path)
    return read_csv(spark, output_path)


def export_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_delivery_before: date = FIRST_DELIVERY_BEFORE,
) -> DataFrame:
    """Incrementally export each site's reviews to CSV: headers first, then older runs, then any remaining runs.

    Returns the file contents, with the headers as row 0. Rerunning on the same directory appends only new runs.
    """
    dataset = Dataset(spark, data_dir)
    output_path = output_dir or generate_output_path(spark, "export")
    initialize_site_exports(
        spark,
        output_path,
        [site.source for site in dataset.sites.select("source").collect()],
    )
    reviews = dataset.store.reviews()
    older_runs = dataset.runs.filter(F.col("run_date") < first_delivery_before)
    append_csv(lookup_join(reviews, older_runs, ["run_id"], "left_semi"), output_path)
    append_csv(reviews, output_path)
    return read_headers(spark, output_path).unionByName(
        read_deliveries(spark, output_path)
    )


def sheet_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the legacy spreadsheets into review and quarantine tables, and return each row's import status."""
    return import_sheets(
        Dataset(spark, data_dir).sheet_rows,
        output_dir or generate_output_path(spark, "sheets"),
    )


def sheet_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill the store from the legacy spreadsheets and return all reviews with their lineage or sheet position."""
    dataset = open_with_writable_store(spark, data_dir, store_dir, inherit_reviews=True)
    backfill_sheets(dataset.sheet_rows, dataset.store)
    return _with_sheet_positions(dataset.store.reviews()).select(
        *LINEAGE_KEY, "sheet_id", "row_no", "source", *RECORD_COLUMNS
    )


def site_row_numbers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign each review a stable per-site row number: legacy spreadsheet rows first, then stored and new reviews."""
    dataset = open_with_writable_store(spark, data_dir, store_dir, inherit_reviews=True)
    backfill_sheets(dataset.sheet_rows, dataset.store)
    SiteRowNumbers(dataset.store).extend()
    ingest(dataset)
    row_numbers = SiteRowNumbers(dataset.store)
    row_numbers.extend()
    return _with_sheet_positions(row_numbers.read()).select(
        "source", "site_row_no", "origin", "sheet_id", "row_no", *LINEAGE_KEY
    )


def _with_sheet_positions(df: DataFrame) -> DataFrame:
    """Add ``sheet_id`` and ``row_no`` to imported reviews and set their lineage columns to null."""
    return df.withColumns(
        sheet_origin()
        | {name: F.when(~is_imported(), F.col(name)) for name in LINEAGE_KEY}
    )


def sheet_gaps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count each legacy spreadsheet's reviews that are missing from the store, to show which sheets can be retired."""
    dataset = Dataset(spark, data_dir, store_dir)
    sheet_reviews = with_record_columns(classify_rows(dataset.sheet_rows)).filter(
        F.col("status") == IMPORTED
    )
    missing_row_no = F.when(~F.col("stored"), F.col("row_no"))
    return (
        with_stored_flag(sheet_reviews, dataset.store.reviews())
        .groupBy("sheet_id", "source")
        .agg(
            F.count("*").alias("review_rows"),
            F.count(missing_row_no).alias("missing_rows"),
            F.min(missing_row_no).alias("first_missing_row"),
        )
    )
