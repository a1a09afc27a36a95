"""Jobs that run the corpus operators on a directory of tables with production settings.

Each job reads its entire input table and returns an auditable summary of the operator's output.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.llm.decontamination import find_contamination
from shelftalk.llm.embedding_dedup import embedding_groups
from shelftalk.llm.exact_scores import quantize
from shelftalk.llm.filter_audit import audit_filters, text_flaws
from shelftalk.llm.frames import text_or_empty
from shelftalk.llm.hard_negatives import mine_hard_negatives
from shelftalk.llm.language_id import identify_languages, train_language_id_model
from shelftalk.llm.main_text import extract_main_text
from shelftalk.llm.packing import pack_documents
from shelftalk.llm.repeated_passages import remove_repeated_passages
from shelftalk.llm.sentence_pieces import encode_pieces
from shelftalk.llm.sharding import assign_shards, shard_for_key
from shelftalk.llm.simhash import find_near_duplicate_groups
from shelftalk.llm.top_k import top_inner_products
from shelftalk.llm.toxicity import score_toxicity, train_toxicity_model
from shelftalk.llm.training import is_held_out
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.partitions import spread
from shelftalk.workspace import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of its token ids and decoded text."""
    model_path = get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    encoded = encode_pieces(
        spread(read_table(spark, data_dir, "documents")), model_path, round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_id_model(docs.filter(~is_held_out()))
    predictions = identify_languages(spread(docs), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs.filter(~is_held_out()), read_table(spark, data_dir, "labels")
    )
    return score_toxicity(spread(docs), model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def build_packing_plan(
    docs: DataFrame, tokenizer_dir: str | None = None, *, with_ids: bool = False
) -> DataFrame:
    """Assign each document piece a position in a 2,048-token sequence, optionally including its token ``ids``."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return pack_documents(
        docs, tokenizer_path, end_id=1, capacity=2048, with_ids=with_ids
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing plan for all documents."""
    return build_packing_plan(
        spread(read_table(spark, data_dir, "documents")), tokenizer_dir
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return word counts and a hash of the remaining text."""
    docs = remove_repeated_passages(
        spread(read_table(spark, data_dir, "documents")), window=50
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty("text"), r"\s{2,}|[\t-\r]", " ")
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length."""
    pages = extract_main_text(spread(read_table(spark, data_dir, "pages")))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group at Hamming distance <= 2."""
    groups = find_near_duplicate_groups(
        spread(read_table(spark, data_dir, "documents")),
        shingle_words=3,
        max_distance=2,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of each embedding whose id is divisible by 20, quantized to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"), 64)
    )
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group within its label, at a cosine threshold of 0.98."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Build a manifest of each document's size, checksum, shard and slot, plus its shard after adding one more."""
    text_bytes = text_or_empty("text").cast("binary")
    record_header_bytes = 16
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + record_header_bytes).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    assignments = assign_shards(materialize(manifest, "manifest"), shards)
    return assignments.withColumn("grown_shard", shard_for_key("doc_id", shards + 1))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-word benchmark match, and hash the list of matched items."""
    docs = spread(read_table(spark, data_dir, "documents"))
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine 10 negatives for each of the top 5 positives of every embedding whose id is divisible by 100.

    Components are quantized to steps of 1/256. Rows whose id is divisible by 7 are moved to the next label, modulo 10.
    """
    label = F.col("label").cast("long")
    key = F.col("vec_id")
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"), 256)
    )
    vectors = vectors.withColumn(
        "label", F.when(key % 7 == 0, (label + 1) % 10).otherwise(label)
    )
    return mine_hard_negatives(
        vectors,
        vectors.filter(key % 100 == 0),
        positives=5,
        negatives=10,
        percents=(30, 90),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five text filters remove per language in every ordering, including good and toxic document counts."""
    is_good, is_toxic = (
        F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic")
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy(F.col("doc_id").alias("key"))
        .agg(is_good, is_toxic)
    )
    labeled_docs = lookup_join(
        text_flaws(spread(read_table(spark, data_dir, "documents"))),
        labels,
        ["key"],
        "left",
    )
    filters = dict(
        zip(
            "ABCDE",
            map(F.col, ("short", "repetitive", "shouting", "symbolic", "copied")),
            strict=True,
        )
    )
    loss_metrics = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    return audit_filters(labeled_docs, filters, F.col("part"), loss_metrics).drop(
        "filter"
    )
