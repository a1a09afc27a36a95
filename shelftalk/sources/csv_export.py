"""Ordered, lossless CSV export of reviews with their spreadsheet headers.

Files are UTF-8, with quotes escaped by doubling. A null is an empty field and the empty string is ``""``, so no null
sentinel is needed. File names are fixed-width, so sorting by name gives row order for any number of files::

    <folder>/source=<site>/<delivery>-<task>-<file>.csv
    <folder>/_manifest/       the name and row count of each file in a full export
    <folder>/_deliveries/     the run IDs and manifest of each delivery (batch) in an incremental export

Executors write and move the files under these names, so the driver's work does not grow with the file count.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk import files
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ordering import assign_row_numbers_from_slots
from shelftalk.operators.partitions import get_shuffle_partitions
from shelftalk.schemas import LINEAGE_KEY, RECORD_COLUMNS, SHEET_HEADERS
from shelftalk.sites import SITE_CODES
from shelftalk.sources.commit_log import CommitLog
from shelftalk.sources.store import ReviewStore
from shelftalk.sources.tables import publish
from shelftalk.sources.task_files import TaskFolder
from shelftalk.workspace import materialize

ROWS_PER_FILE = 1_000_000  # Stay within the row limit of spreadsheet applications
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HEADER_LINE = ",".join(SHEET_HEADERS.values()) + "\n"
_MANIFEST_SCHEMA = "name string, rows bigint"
_FILE_NAME_DIGITS = 10
_FILE_NAME_TEMPLATE = "-".join([f"{{:0{_FILE_NAME_DIGITS}d}}"] * 3) + ".csv"
_HEADER_FILE_NAME = _FILE_NAME_TEMPLATE.format(0, 0, 0)


def _write_sorted(
    reviews: DataFrame, folder: str, delivery_id: int, rows_per_file: int
) -> None:
    """Write sorted CSV files and their manifest. Range partitioning spreads a skewed site across many tasks."""
    folder_uri = files.qualify_path(reviews.sparkSession, folder)

    def assign_lines_to_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Array]]:
        partition_id = TaskContext.get().partitionId()
        site = None
        row_count = 0
        for batch in batches:
            while batch.num_rows:
                if batch["source"][0] != site:
                    site, row_count = batch["source"][0], 0
                file_index, rows_in_file = divmod(row_count, rows_per_file)
                chunk_size = pc.sum(
                    pc.equal(batch["source"][: rows_per_file - rows_in_file], site)
                ).as_py()
                yield f"source={site}/{_FILE_NAME_TEMPLATE.format(delivery_id, partition_id, file_index)}", batch[
                    "line"
                ][
                    :chunk_size
                ]
                batch = batch[chunk_size:]
                row_count = row_count + chunk_size

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = TaskFolder(folder_uri)
        for name, chunks in groupby(
            assign_lines_to_files(batches), lambda chunk: chunk[0]
        ):
            line_count = target.write(
                name, chain([pa.array([_HEADER_LINE])], (chunk[1] for chunk in chunks))
            )
            yield pa.record_batch({"name": [name], "rows": [line_count - 1]})

    line = F.concat(
        F.to_csv(F.struct(*RECORD_COLUMNS), _CSV_OPTIONS | {"header": False}),
        F.lit("\n"),
    ).alias("line")
    manifest = (
        reviews.orderBy("source", *LINEAGE_KEY)
        .select("source", line)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    manifest.write.parquet(f"{folder}/_manifest")


def _publish_staged_files(spark: SparkSession, folder: str, staging_dir: str) -> None:
    """Move a committed delivery's remaining files from the ``staging_dir`` subdirectory into the export."""
    folder_uri = files.qualify_path(spark, folder)
    success_marker = f"{folder}/{staging_dir}/handed-over"

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = TaskFolder(folder_uri)
        for batch in batches:
            for name in batch["name"].to_pylist():
                target.move(f"{staging_dir}/{name}", name)
            yield batch

    if not files.exists(spark, success_marker):
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder}/{staging_dir}/_manifest/*.parquet"
        )
        moved = manifest.repartition(
            get_shuffle_partitions(manifest), "name"
        ).mapInArrow(move_files, _MANIFEST_SCHEMA)
        moved.write.format("noop").mode("append").save()
        files.create_if_absent(spark, success_marker, "")


def initialize_site_exports(
    spark: SparkSession, folder: str, sites: Iterable[str]
) -> None:
    """Create a header-only file for each site that has no CSV files yet."""
    for site in sites:
        if not files.exists(spark, f"{folder}/source={site}/*.csv"):
            files.create_if_absent(
                spark, f"{folder}/source={site}/{_HEADER_FILE_NAME}", _HEADER_LINE
            )


def write_csv(
    reviews: DataFrame,
    folder: str,
    rows_per_file: int = ROWS_PER_FILE,
    sites: Iterable[str] = SITE_CODES,
) -> None:
    """Write a new full export sorted by lineage key. Any of ``sites`` without reviews gets a header-only file."""
    if files.exists(reviews.sparkSession, folder):
        raise FileExistsError(f"{folder} already exists")
    _write_sorted(reviews, folder, 1, rows_per_file)
    initialize_site_exports(reviews.sparkSession, folder, sites)


def append_csv(
    reviews: DataFrame,
    folder: str,
    rows_per_file: int = ROWS_PER_FILE,
    origin: dict | None = None,
) -> None:
    """Append the runs missing from an incremental export, as new files that sort after the existing ones.

    A delivery's files and run IDs are staged, then committed atomically with its ``origin``. A failure before the
    commit exports nothing. After a failure past the commit, the next call finishes moving the files.
    """
    spark = reviews.sparkSession
    log = CommitLog(spark, f"{folder}/_deliveries")
    committed_dirs = [entry["staged"] for entry in log.entries()]
    if files.exists(spark, f"{folder}/_manifest"):
        raise ValueError(
            f"{folder} was exported in one go and has no note of its runs; start a new folder"
        )
    if committed_dirs:
        _publish_staged_files(spark, folder, committed_dirs[-1])
    exported_runs = spark.read.schema("run_id bigint").parquet(
        *(f"{folder}/{staging_dir}/runs" for staging_dir in committed_dirs)
    )
    staging_dir = f"_deliveries/{uuid4().hex}"
    new_runs = publish(
        reviews.select("run_id").distinct().exceptAll(exported_runs),
        "runs",
        f"{folder}/{staging_dir}/runs",
    )
    new_reviews = lookup_join(reviews, new_runs, ["run_id"], "left_semi")
    _write_sorted(
        new_reviews, f"{folder}/{staging_dir}", len(committed_dirs) + 1, rows_per_file
    )
    log.append({"staged": staging_dir, "origin": origin}, len(committed_dirs))
    _publish_staged_files(spark, folder, staging_dir)


def export_incremental(
    store: ReviewStore, folder: str, sites: Iterable[str] = SITE_CODES
) -> None:
    """Update an incremental export, reading only the store commits made since ``sites`` were last exported.

    Each delivery records the store's latest attempt. A full scan is needed if a site is new to the export, if the store
    lacks that attempt (as a vacuumed copy does), or for plain tables. Runs that were already exported are not updated.
    """
    sites, attempts = sorted(sites), store.attempts()
    version_by_attempt = {
        attempt: version for version, attempt in enumerate(attempts, 1)
    }
    deliveries, version_by_site = (
        CommitLog(store.spark, f"{folder}/_deliveries").entries(),
        {},
    )
    for origin in filter(None, (delivery.get("origin") for delivery in deliveries)):
        version_by_site |= dict.fromkeys(
            origin["sites"], version_by_attempt.get(origin["attempt"], 0)
        )
    exported_version = min((version_by_site.get(site, 0) for site in sites), default=0)
    if attempts and exported_version == len(attempts):
        _publish_staged_files(store.spark, folder, deliveries[-1]["staged"])
        return
    initialize_site_exports(store.spark, folder, sites)
    reviews = (
        store.at(len(attempts))
        .reviews(*attempts[exported_version:])
        .filter(F.col("source").isin(sites))
    )
    append_csv(
        reviews,
        folder,
        origin={"attempt": attempts[-1], "sites": sites} if attempts else None,
    )


def _lines(spark: SparkSession, folder: str, **options) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in (*SHEET_HEADERS.values(), "source"))
    # Spark always reads an empty field as null. A random nullValue prevents a quoted "" from being read as null too.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue=uuid4().hex, mode="FAILFAST"
    )
    file_name = F.col("_metadata.file_name")
    return (
        reader.options(**options)
        .csv(folder)
        .select(
            "source",
            file_name.alias("block"),
            F.substring(file_name, 1, _FILE_NAME_DIGITS)
            .try_cast("int")
            .alias("delivery"),
            *(F.col(header).alias(name) for name, header in SHEET_HEADERS.items()),
        )
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export as ``source``, ``row_no`` (position in the site's files), ``delivery`` and the record columns."""
    # Spark never splits multi-line files, so the rows of each file get consecutive IDs.
    indexed_df = materialize(
        _lines(spark, folder).withColumn("slot", F.monotonically_increasing_id()),
        "lines",
    )
    return assign_row_numbers_from_slots(indexed_df, "row_no", keys=["source"]).select(
        "source", "row_no", "delivery", *RECORD_COLUMNS
    )


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export as ``source``, ``row_no`` and the record columns."""
    return read_deliveries(spark, folder).drop("delivery")


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read each header-only file as row 0, with the same schema as :func:`read_deliveries`."""
    header_df = _lines(spark, folder, header=False, pathGlobFilter=_HEADER_FILE_NAME)
    return header_df.select(
        "source", F.lit(0).cast("long").alias("row_no"), "delivery", *RECORD_COLUMNS
    )
