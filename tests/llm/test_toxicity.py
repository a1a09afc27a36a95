import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelftalk.llm import jobs
from shelftalk.llm.toxicity import score_toxicity, train_toxicity_model
from shelftalk.llm.word_cnn import WordCnn
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, read_input_rows, prose

LABELS_SCHEMA = "doc_id long, toxic int"
# A made-up insult.
TOXIC_WORD = "zorblax"


def make_small_network():
    rng = np.random.default_rng(0)
    embeddings = np.vstack([rng.normal(size=(30, 3)), np.zeros(3)])
    lengths = np.array([0, 1, 40, 7])
    return (
        WordCnn.create(np.ones(3), (1, 2, 3), 2, rng),
        embeddings,
        rng.integers(0, 30, lengths.sum()),
        lengths,
    )


def test_backpropagation_matches_numerical_gradients():
    network, embeddings, word_ids, lengths = make_small_network()
    labels = np.array([0, 1, 1, 0])
    rng = np.random.default_rng(1)
    padded_ids, offsets = network.lay_out(word_ids, lengths)
    gradients, positions, d_vectors = network.gradients(
        embeddings[padded_ids], offsets, lengths, labels
    )
    d_embeddings = np.zeros_like(embeddings)
    np.add.at(d_embeddings, padded_ids[positions], d_vectors)

    def compute_loss():
        return np.logaddexp(
            0, (1 - 2 * labels) * network.logits(embeddings, word_ids, lengths)
        ).mean()

    for params, gradient in [
        (embeddings, d_embeddings),
        *((network.weights[name], gradients[name]) for name in gradients),
    ]:
        # The padding embedding and the unused taps of narrow filters are fixed at zero and are not trainable.
        perturbation = 1e-7 * rng.normal(size=params.shape) * (params != 0)
        loss_before = compute_loss()
        params += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_logits_match_naive_convolution():
    network, embeddings, word_ids, lengths = make_small_network()
    weights, expected = network.weights, []
    for sequence in np.split(word_ids, lengths.cumsum()[:-1]):
        logit = weights["bias"][0]
        for filter_index, width in enumerate([1, 1, 2, 2, 3, 3]):
            taps = weights["filters"][filter_index].reshape(3, -1)
            windows = (
                sequence[start : start + width] for start in range(len(sequence) + 1)
            )
            max_pooled = max(
                sum(tap @ embeddings[word_id] for tap, word_id in zip(taps, window))
                for window in windows
            )
            logit += weights["output"][filter_index] * max(
                0, max_pooled + weights["shift"][filter_index]
            )
        expected.append(logit)
    assert network.logits(embeddings, word_ids, lengths) == pytest.approx(expected)


def test_logits_are_independent_of_batching():
    network, embeddings, word_ids, lengths = make_small_network()
    unbatched = [
        network.logits(embeddings, ids, np.array([len(ids)]))[0]
        for ids in np.split(word_ids, lengths.cumsum()[:-1])
    ]
    for chunk_size in (1, 5, 1000):
        assert network.logits(
            embeddings, word_ids, lengths, chunk_size
        ) == pytest.approx(unbatched)


def test_handles_edge_cases_and_detects_toxic_word_at_end_of_long_text(spark):
    def make_text(doc_id):
        return f"{prose(15, doc_id, 'abc')} {TOXIC_WORD * (doc_id % 4 == 0)} {prose(15, -doc_id, 'abc')}"

    rows = [
        (doc_id, make_text(doc_id), ["en", "fr", None][doc_id % 3])
        for doc_id in range(400)
    ] + [(401, None, "en"), (None, "", "en")]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(402)] + [
        (None, 1),
        (1, None),
        (4, 0),
    ]
    docs_df = spark.createDataFrame(
        rows + rows[:5], f"{DOCS_SCHEMA}, lang string"
    ).withColumn("label", F.lit("x"))
    model = train_toxicity_model(
        docs_df, spark.createDataFrame(labels * 2, LABELS_SCHEMA)
    )
    assert set(model.thresholds) == {"en", "fr", "und"}

    long_text = prose(100_000, "long", "abc")
    cases = [(0, text) for text in [*EDGE_CASE_TEXTS, long_text]] + [
        (1, f"{long_text} “{TOXIC_WORD.upper()}”!")
    ] * 2
    scored = score_toxicity(
        spark.createDataFrame(cases, DOCS_SCHEMA).withColumn("score", F.lit("x")), model
    ).collect()
    assert [row.predicted for row in scored] == [toxic for toxic, _ in cases]
    assert all(0 <= row.score <= 1 for row in scored)


def test_out_of_sample_labels_adjust_per_language_threshold(spark):
    alphabets = {"en": "abc", "fr": "klm"}
    sample_bytes = 40_000

    def make_row(doc_id, language, has_toxic_word, padding=0):
        return (
            doc_id,
            f"{prose(12, doc_id, alphabets[language])} {TOXIC_WORD * has_toxic_word}{' ' * padding}",
            language,
        )

    short_rows = [
        make_row(doc_id, ["en", "fr"][doc_id % 2], doc_id % 3 == 0)
        for doc_id in range(300)
    ]
    # These rows are too large for the training sample, and their labels mark the word as non-toxic in French.
    long_rows = [
        make_row(doc_id, "fr", True, sample_bytes) for doc_id in range(300, 500)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 300 and doc_id % 3 == 0)) for doc_id in range(500)],
        LABELS_SCHEMA,
    )
    docs_df = spark.createDataFrame(
        short_rows + long_rows, f"{DOCS_SCHEMA}, lang string"
    )
    model = train_toxicity_model(docs_df, labels_df, sample_bytes=sample_bytes)
    english_score, french_score = model.scores(
        pa.array([make_row(-1, language, True)[1] for language in alphabets])
    )
    assert french_score < 0.5 <= english_score


def test_training_ignores_documents_with_only_null_labels(spark):
    docs_df = spark.createDataFrame(
        [(1, "a", "en"), (2, TOXIC_WORD, "en"), (3, "unjudged", "en")],
        f"{DOCS_SCHEMA}, lang string",
    )
    labels_df = spark.createDataFrame([(1, 0), (2, 1), (3, None)], LABELS_SCHEMA)
    model_with_null, model_without_null = (
        train_toxicity_model(docs_df, df) for df in (labels_df, labels_df.dropna())
    )
    texts = pa.array(["a", TOXIC_WORD, "unjudged"])
    assert (
        model_with_null.scores(texts).tolist()
        == model_without_null.scores(texts).tolist()
    )


def test_uses_default_threshold_with_one_example_per_class(spark):
    docs_df = spark.createDataFrame(
        [(1, "a", "en"), (2, TOXIC_WORD, None)], f"{DOCS_SCHEMA}, lang string"
    )
    assert train_toxicity_model(
        docs_df, spark.createDataFrame([(1, 0), (2, 1)], LABELS_SCHEMA)
    ).thresholds == {"und": 0}


def test_single_class_training_data_yields_zero_scores(spark):
    docs_df = spark.createDataFrame([(1, "a", "en")], f"{DOCS_SCHEMA}, lang string")
    model = train_toxicity_model(
        docs_df, spark.createDataFrame([(1, 0)], LABELS_SCHEMA)
    )
    assert score_toxicity(docs_df, model).first()[3:] == (0, 0)
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_holdout_recall_and_false_positive_rate_meet_targets(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_input_rows(data_root, "labels", "sf0.1")
    }
    scored = jobs.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    y_true, y_pred = np.transpose(
        [
            (labels[r.doc_id], r.predicted)
            for r in scored
            if r.held_out and r.doc_id in labels
        ]
    )
    assert y_pred[y_true == 1].mean() >= 0.85
    assert y_pred[y_true == 0].mean() <= 0.02
