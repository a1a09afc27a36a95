"""Turn raw documents into packed training sequences: filter, deduplicate and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages but the last return exactly the ``documents`` columns and drop any extra
columns, regardless of name. Empty input produces empty output, and texts are never truncated on read.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.llm.frames import TEXT_BATCH_BYTES
from shelftalk.llm.jobs import build_packing_plan, read_table
from shelftalk.llm.language_id import identify_languages, train_language_id_model
from shelftalk.llm.repeated_passages import remove_repeated_passages
from shelftalk.llm.simhash import drop_near_duplicates
from shelftalk.llm.toxicity import score_toxicity, train_toxicity_model
from shelftalk.operators.partitions import spread
from shelftalk.workspace import Workspace, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_FAMILIARITY = 1 / 3
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the operators' batch size, unless the session already sets a limit.

    The JVM allocates each batch off-heap and retains that memory, and the Python worker holds a second copy. The
    setting is not restored because stages are lazy and only run when their result is written.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, TEXT_BATCH_BYTES)


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Drop texts that are null, have no letters, or are over two thirds outside the languages learned from ``lang``.

    If ``languages`` is given, also drop texts predicted to be in any other language. A null ``lang`` alone does not
    exclude a row. If no row has a language label, keep all texts that contain a letter.
    """
    _limit_arrow_batch_size(spark)
    model = train_language_id_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}")).select(DOCUMENT_COLUMNS)
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = identify_languages(spread(docs), model)
    return predictions.filter(
        is_allowed & (F.col("familiarity") >= MIN_FAMILIARITY)
    ).select(DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Keep all rows if a class has no labels."""
    _limit_arrow_batch_size(spark)
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(spread(docs), model)
        .filter(F.col("predicted") == 0)
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicates, keeping one row with the smallest ``doc_id`` per group."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(
        spread(docs.select(DOCUMENT_COLUMNS)), shingle_words=3, max_distance=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents that lose every word.

    ``n_chars`` is recomputed for shortened texts. All other rows are unchanged.
    """
    _limit_arrow_batch_size(spark)
    deduplicated = remove_repeated_passages(
        spread(docs.select(DOCUMENT_COLUMNS)), window=50
    )
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    retained_docs = deduplicated.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_docs.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence.

    This is all the input ``assemble_sequences`` needs to build training rows. A null text yields only the end token.
    """
    _limit_arrow_batch_size(spark)
    return build_packing_plan(spread(docs), with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for name, stage in filter_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
