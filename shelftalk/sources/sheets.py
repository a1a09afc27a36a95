"""Import the legacy spreadsheets that predate the store. Cells are mapped to columns by position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk import files
from shelftalk.operators.joins import lookup_join
from shelftalk.records import review_id
from shelftalk.schemas import RECORD_COLUMNS, SHEET_HEADERS
from shelftalk.sources.store import ReviewStore
from shelftalk.workspace import materialize, scratch_scope

BAD_SHEET = "bad_sheet"
HEADER = "header"
BLANK = "blank"
BAD_WIDTH = "bad_width"
IMPORTED = "imported"
_ROW_KEY = ["sheet_id", "row_no", "source"]
# Imports are stored as runs with ids starting from this value, so they sort before all crawl runs.
_FIRST_IMPORT_RUN_ID = -(2**63)
_TOKEN_LIST_PATTERN = r"\A\[(?:'[^']*'(?:, *'[^']*')*+)?\]\z"


def _record(cells: Column) -> dict[str, Column]:
    """Map cells to record columns, normalizing booleans and n11 class lists to the store's format."""
    record = {name: cells[index] for index, name in enumerate(RECORD_COLUMNS)}
    verification = record["verification"]
    rating = record["rating"]
    tokens = F.array_join(F.regexp_extract_all(rating, F.lit("'([^']*)'"), 1), " ")
    return record | {
        "verification": F.when(
            verification.isin("True", "False"), F.lower(verification)
        ).otherwise(verification),
        "rating": F.when(
            (F.col("source") == "n11") & rating.rlike(_TOKEN_LIST_PATTERN), tokens
        ).otherwise(rating),
    }


def classify_rows(sheet_rows: DataFrame) -> DataFrame:
    """Deduplicate rows and assign each a ``status``. A sheet is rejected entirely unless row 1 is the header."""
    cells = F.col("cells")
    is_header = cells == F.lit(list(SHEET_HEADERS.values()))
    valid_sheets = sheet_rows.filter((F.col("row_no") == 1) & is_header).select(
        "sheet_id", F.lit(True).alias("sound")
    )
    status = (
        F.when(F.col("sound").isNull(), BAD_SHEET)
        .when(is_header, HEADER)
        .when(cells.isNull() | ~F.exists(cells, lambda cell: cell.isNotNull()), BLANK)
        .when(F.size(cells) != len(RECORD_COLUMNS), BAD_WIDTH)
        .otherwise(IMPORTED)
    )
    rows = lookup_join(
        sheet_rows.dropDuplicates(["sheet_id", "row_no"]),
        valid_sheets.distinct(),
        ["sheet_id"],
        "left",
    )
    return rows.select(*_ROW_KEY, status.alias("status"), "cells")


def with_record_columns(classified: DataFrame) -> DataFrame:
    """Expand ``cells`` into the 15 record columns, which are null unless the row's status is ``imported``."""
    record = _record(F.when(F.col("status") == IMPORTED, F.col("cells")))
    return classified.select(
        *_ROW_KEY, "status", *(cell.alias(name) for name, cell in record.items())
    )


def import_sheets(sheet_rows: DataFrame, folder: str) -> DataFrame:
    """Write the ``reviews`` and ``quarantine`` tables under ``folder``, and return every row with its status."""
    classified = materialize(classify_rows(sheet_rows), "sheet-lines")
    report = with_record_columns(classified)
    status = F.col("status")
    report.filter(status == IMPORTED).drop("status").write.parquet(f"{folder}/reviews")
    classified.filter(status.isin(BAD_SHEET, BAD_WIDTH)).write.parquet(
        f"{folder}/quarantine"
    )
    return report


def with_stored_flag(records: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add a ``stored`` flag indicating whether each sheet record already exists in ``reviews``.

    Sheets do not distinguish empty strings from nulls, so the two are treated as equal.
    """
    normalized_id = review_id(lambda cell: F.nullif(cell, F.lit("")))
    stored_ids = reviews.select(
        normalized_id.alias("review_id"), F.lit(True).alias("stored")
    ).distinct()
    joined = lookup_join(
        records.withColumn("review_id", normalized_id),
        stored_ids,
        ["review_id"],
        "left",
    )
    return joined.drop("review_id").fillna(False, "stored")


def backfill_sheets(sheet_rows: DataFrame, store: ReviewStore) -> None:
    """Append sheet reviews that are missing from the store, and add new invalid rows to its ``sheet_rejects`` table.

    The reviews are committed as one run with no feed, so no cutoff changes. See :func:`sheet_origin` for their lineage.
    """
    spark = store.spark
    attempt = store.begin()
    status = F.col("status")
    with scratch_scope(spark):
        classified = materialize(classify_rows(sheet_rows), "sheet-lines")
        rejects_path = f"{store.root}/sheet_rejects.parquet"
        existing_rejects = spark.read.schema(classified.schema).parquet(
            *files.glob(spark, rejects_path)
        )
        new_rejects = classified.filter(status.isin(BAD_SHEET, BAD_WIDTH)).join(
            existing_rejects, _ROW_KEY, "left_anti"
        )
        new_rejects.write.parquet(f"{rejects_path}/attempt={attempt}")

        records = with_stored_flag(
            with_record_columns(classified).filter(status == IMPORTED), store.reviews()
        )
        lineage = {
            "run_id": F.lit(_FIRST_IMPORT_RUN_ID + attempt),
            "listing_page": F.shiftright("sheet_id", 32).cast("int"),
            "product_pos": (F.pmod("sheet_id", F.lit(2**32)) - 2**31).cast("int"),
            "variant_pos": F.lit(0),
            "page_no": F.lit(0),
            "pos": F.col("row_no"),
        }
        missing = materialize(
            records.filter(~F.col("stored")).withColumns(lineage), "missing"
        )
        if not missing.isEmpty():
            store.append(attempt, missing)
            checkpoint = {
                "run_id": lineage["run_id"],
                "feed_id": F.lit(None).cast("long"),
                "cutoff": F.lit(None),
            }
            store.commit(attempt, spark.range(1).withColumns(checkpoint))


def is_imported() -> Column:
    """Return whether a stored review was imported from a spreadsheet."""
    return F.col("run_id") < _FIRST_IMPORT_RUN_ID // 2


def sheet_origin() -> dict[str, Column]:
    """Decode ``sheet_id`` and ``row_no`` from an imported review's lineage. Both are null for collected reviews."""
    sheet_id = F.shiftleft(F.col("listing_page").cast("long"), 32) + (
        F.col("product_pos") + F.lit(2**31)
    )
    return {
        "sheet_id": F.when(is_imported(), sheet_id),
        "row_no": F.when(is_imported(), F.col("pos")),
    }
