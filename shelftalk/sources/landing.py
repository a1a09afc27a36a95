"""Batch-load the JSON Lines files that crawlers upload, and account for every line of a completed delivery.

For streaming ingestion, see :mod:`shelftalk.streaming.landing`. This module classifies every line in a single pass and
partitions the output by outcome, site and page kind::

    <folder>/outcome=loaded/source=<site>/kind=<kind>/   valid captures
    <folder>/outcome=unfinished/...                      captures held back until their run is announced
    <folder>/outcome=repeat/...                          duplicate counts for each capture
    <folder>/outcome=malformed/...                       not a JSON object; quarantined with the raw text
    <folder>/outcome=incomplete/...                      missing a required column; quarantined with the raw text
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk import schemas
from shelftalk.functions.payloads import parse_json_object
from shelftalk.operators.joins import lookup_join
from shelftalk.schemas import CAPTURE_COLUMNS

MALFORMED = "malformed"
REPEAT = "repeat"
UNFINISHED = "unfinished"
LOADED = "loaded"
INCOMPLETE, UNKNOWN = "incomplete", "unknown"
_REQUIRED_COLUMNS = ["capture_id", "source", "run_id", "kind", "url", "fetched_at"]
_OUTPUT_SCHEMA = f"{schemas.CAPTURES_SCHEMA}, raw_line string, line_count bigint, body_chars bigint, outcome string"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``value`` into capture columns. Invalid lines get nulls, with ``flaw`` and ``raw_line`` populated."""
    capture = F.col("capture")
    is_valid = reduce(and_, (capture[name].isNotNull() for name in _REQUIRED_COLUMNS))
    return (
        lines.select(
            "value",
            parse_json_object(F.col("value"), schemas.CAPTURES_SCHEMA).alias("capture"),
        )
        .withColumn(
            "flaw", F.when(capture.isNull(), MALFORMED).when(~is_valid, INCOMPLETE)
        )
        .withColumns(
            {
                "capture": F.when(is_valid, capture),
                "raw_line": F.when(~is_valid, F.col("value")),
            }
        )
        .select("capture.*", "raw_line", "flaw")
    )


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per capture or distinct invalid line, with its occurrence count in ``copies``."""
    grouped = parse_lines(lines).groupBy("capture_id", "raw_line", "flaw")
    deduped = grouped.agg(
        F.any_value(F.struct(*CAPTURE_COLUMNS)).alias("capture"),
        F.count("*").alias("copies"),
    )
    return deduped.select("capture.*", "raw_line", "flaw", "copies")


def classify_lines(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Assign an outcome to every line in ``value``. Each output row represents ``line_count`` input lines."""
    finished_runs = runs.select("run_id", F.lit(True).alias("finished"))
    copies = F.col("copies")
    outcome = F.coalesce(
        "flaw", F.when(F.col("finished"), LOADED).otherwise(UNFINISHED)
    )
    duplicates = F.when(F.isnotnull("flaw"), 0).otherwise(copies - 1)
    stacked = F.stack(
        F.lit(2), outcome, copies - duplicates, F.lit(REPEAT), duplicates
    ).alias("outcome", "line_count")
    return (
        lookup_join(_deduplicate_lines(lines), finished_runs, ["run_id"], "left")
        .select(*CAPTURE_COLUMNS, "raw_line", stacked)
        .filter(F.col("line_count") > 0)
        .withColumn("body_chars", F.zeroifnull(F.length("body")) * F.col("line_count"))
        .withColumn("body", F.when(F.col("outcome") != REPEAT, F.col("body")))
        .fillna(UNKNOWN, ["source", "kind"])
    )


def load_captures(
    spark: SparkSession, landing_dir: str, runs: DataFrame, folder: str
) -> DataFrame:
    """Load the files in ``landing_dir`` into a new ``folder``, and return totals by outcome, site and page kind."""
    keys = ["outcome", "source", "kind"]
    classify_lines(spark.read.text(landing_dir), runs).hint(
        "rebalance", *keys
    ).write.partitionBy(*keys).parquet(folder)
    return (
        read_outcomes(spark, folder)
        .groupBy("outcome", "source", "kind")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("body_chars").alias("body_chars"),
        )
    )


def read_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full output of a load, across all outcomes."""
    return spark.read.schema(_OUTPUT_SCHEMA).parquet(folder)


def read_loaded_captures(
    spark: SparkSession, folder: str, *, with_held_back: bool = False
) -> DataFrame:
    """Read the valid captures of a load.

    Set ``with_held_back`` to include captures from unfinished runs. Collection only processes announced runs, so it
    picks these captures up as soon as their run is announced.
    """
    outcomes = [LOADED, UNFINISHED] if with_held_back else [LOADED]
    return (
        read_outcomes(spark, folder)
        .filter(F.col("outcome").isin(outcomes))
        .select(*CAPTURE_COLUMNS)
    )
