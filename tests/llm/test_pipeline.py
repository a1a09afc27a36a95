import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelftalk.llm import jobs
from tests.llm.corpus import read_input_rows, to_sorted_tuples, prose
from tests.support.session import settings

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG_TEXT = prose(30_000, 1)
EDGE_CASE_ROWS = [
    (1, None, "en", "s", None),
    (2, "", None, None, 0),
    (3, "twice here", "en", "s", 10),
    (3, "twice here", "en", "s", 10),
    (None, "no key at all", None, "s", 13),
    (4, LONG_TEXT, "en", "s", len(LONG_TEXT)),
    (5, LONG_TEXT, "en", "s", len(LONG_TEXT)),
]
RETAINED_EDGE_CASE_ROWS = {
    "language_id": [2, 3, 4, 5, 6],
    "toxicity": [0, 1, 2, 3, 4, 5, 6],
    "simhash_near_dedup": [0, 2, 4, 5],
    "substring_dedup": [0, 1, 2, 3, 4, 5],
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_root, name, stage
):
    colliding_columns = {
        column: F.lit("x")
        for column in ("score", "predicted", "fingerprint", "n_removed", "start")
    }
    docs_df = spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).withColumns(
        colliding_columns
    )
    data_dir = str(data_root / "sf0.001")
    actual = stage(spark, docs_df, data_dir).collect()
    if name in RETAINED_EDGE_CASE_ROWS:
        assert to_sorted_tuples(actual) == to_sorted_tuples(
            EDGE_CASE_ROWS[i] for i in RETAINED_EDGE_CASE_ROWS[name]
        )
    else:
        assert to_sorted_tuples(
            [row.doc_id] for row in actual if row.start == 0
        ) == to_sorted_tuples(row[:1] for row in EDGE_CASE_ROWS)
    assert stage(spark, docs_df.limit(0), data_dir).collect() == []


def test_limits_arrow_batch_size_unless_already_configured(spark):
    docs_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    conf_key = corpus_pipeline.ARROW_BATCH_BYTES_CONF
    with settings(spark, {conf_key: "5m"}):
        corpus_pipeline.keep_known_languages(spark, docs_df, "")
        assert spark.conf.get(conf_key) == "5m"
        spark.conf.unset(conf_key)
        corpus_pipeline.keep_known_languages(spark, docs_df, "")
        assert int(spark.conf.get(conf_key)) == 2 << 20


def test_drops_texts_in_unseen_scripts_but_keeps_texts_quoting_them(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs_df = jobs.read_table(spark, data_dir, "documents")
    docs_with_letters = (
        docs_df.filter(F.col("text").rlike(r"\p{L}"))
        .orderBy(F.desc("n_chars"))
        .collect()
    )
    # Synthetic words in Georgian, Hebrew, Thai and Korean scripts.
    unseen_texts = [
        prose(40, 1, letters)
        for letters in ("აბგდევზთ", "אבגדהוזח", "กขคงจฉชซ", "가나다라마바사아")
    ]
    extra_rows = [
        (-1, f"{docs_with_letters[0].text} {unseen_texts[0]} 😀"),
        *((-2 - i, text) for i, text in enumerate(unseen_texts)),
    ]
    mixed_df = docs_df.unionByName(
        spark.createDataFrame(extra_rows, "doc_id long, text string"),
        allowMissingColumns=True,
    )
    actual = corpus_pipeline.keep_known_languages(spark, mixed_df, data_dir).collect()
    assert {row.doc_id for row in actual} == {
        -1,
        *(row.doc_id for row in docs_with_letters),
    }


def test_drops_noise_and_unseen_or_excluded_languages(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs_df = jobs.read_table(spark, data_dir, "documents")
    # Synthetic product reviews in Turkish, Finnish and Swahili.
    unseen_texts = [
        "Bu ürünü geçen hafta satın aldım ve çok memnun kaldım. Kargo hızlıydı, çamaşır makinesi sessiz çalışıyor.",
        "Ostin tämän tuotteen viime viikolla ja olen ollut siihen erittäin tyytyväinen. Pesukone käy hiljaa.",
        "Nilinunua bidhaa hii wiki iliyopita na nimeridhika sana. Mashine ya kufulia inafanya kazi kimya kimya.",
    ]
    extra_rows = [
        (-1 - i, text)
        for i, text in enumerate(
            unseen_texts + [prose(40, seed) for seed in range(100)]
        )
    ]
    mixed_df = docs_df.unionByName(
        spark.createDataFrame(extra_rows, "doc_id long, text string"),
        allowMissingColumns=True,
    )
    actual = corpus_pipeline.keep_known_languages(
        spark, mixed_df, data_dir, languages=["en", "es", "fr"]
    ).collect()
    assert {row.doc_id for row in actual} == {
        row.doc_id for row in docs_df.collect() if row.lang != "de"
    }


def test_pipeline_applies_every_stage_and_retains_clean_documents(
    spark, data_root, tmp_path
):
    docs = read_input_rows(data_root, "documents", "sf0.01")
    labels = read_input_rows(data_root, "labels", "sf0.01")
    texts = {row["doc_id"]: row["text"] for row in docs}
    clean_ids = [row["doc_id"] for row in labels if not row["toxic"]]
    toxic_ids = [row["doc_id"] for row in labels if row["toxic"]]
    source_words, other_words = [
        texts[key].split()
        for key in sorted(clean_ids)
        if len(set(texts[key].split())) > 150
    ][:2]
    unique_text = " ".join(reversed(other_words))
    injected = {
        9001: "12 34 !!",
        9002: "\n".join(source_words),
        9003: f"{unique_text} {' '.join(source_words[20:90])}",
    }
    extra_rows = [{"doc_id": key, "text": text} for key, text in injected.items()]
    pq.write_table(
        pa.Table.from_pylist(docs + extra_rows), tmp_path / "documents.parquet"
    )
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    token_counts = {row.doc_id: row.doc_tokens for row in pieces}
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path("word_bpe_49k.json"))
    assert token_counts.keys() & injected.keys() == {9003}
    assert (
        token_counts[9003]
        == len(tokenizer.encode(unique_text, add_special_tokens=False)) + 1
    )
    packed_ids = [token for row in pieces if row.doc_id == 9003 for token in row.ids]
    assert packed_ids == [
        *tokenizer.encode(unique_text, add_special_tokens=False).ids,
        1,
    ]
    assert len(token_counts.keys() & toxic_ids) <= 0.1 * len(toxic_ids)
    assert len(token_counts.keys() & clean_ids) >= 0.85 * len(clean_ids)
