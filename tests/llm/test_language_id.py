from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelftalk.llm import byte_gru, jobs
from shelftalk.llm.language_id import identify_languages, train_language_id_model
from shelftalk.llm.training import balanced_sample
from tests.llm.corpus import read_input_rows, prose

# Alphabets of two synthetic languages.
ALPHABETS = {"aa": "abcdefg", "zz": "efgßøжя"}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(30, seed, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(20)
    ]
    edge_cases = [(None, "aa"), ("", "zz"), ("123", "digits"), ("unlabelled", None)]
    return train_language_id_model(
        spark.createDataFrame(rows + edge_cases + rows[:1] * 100, LABELLED_SCHEMA),
        steps=40,
    )


def test_gru_forward_pass_matches_reference_loop():
    def softsign(value):
        return value / (1 + abs(value))

    rng = np.random.default_rng(0)
    weights = byte_gru.init_weights(4, 3, rng)
    data = rng.integers(0, 256, (7, 2))
    actual = byte_gru.position_probabilities(weights, data)
    for batch_idx, text in enumerate(data.T):
        logits = np.tile(weights["bias"].ravel(), (len(text), 1))
        for direction, positions in enumerate(
            [range(len(text)), reversed(range(len(text)))]
        ):
            state = np.zeros(4)
            for position in positions:
                input_proj = weights["input"][:, 256 * direction + text[position]]
                hidden_proj = [state @ gate[direction] for gate in weights["recurrent"]]
                reset, update = (
                    (1 + softsign(input_proj[gate] + hidden_proj[gate])) / 2
                    for gate in (0, 1)
                )
                state = update * state + (1 - update) * softsign(
                    input_proj[2] + reset * hidden_proj[2]
                )
                logits[position] += weights["output"][direction] @ state
        assert actual[:, :, batch_idx].T == pytest.approx(
            np.exp(logits) / np.exp(logits).sum(1, keepdims=True), abs=1e-5
        )


def test_breaks_language_ties_alphabetically(model):
    zeroed_model = replace(
        model, weights={name: 0 * value for name, value in model.weights.items()}
    )
    assert zeroed_model.predict(pa.array(["ßøжя"]))[0].tolist() == ["aa"]


def test_learns_from_ends_of_long_texts_with_custom_context_size(spark):
    endings = {"aa": "აბგდევზთ", "zz": "אבגדהוזח"}
    rows = [
        (f"{prose(400, seed, 'abc')} {prose(40, seed, endings[lang])}", lang)
        for lang in endings
        for seed in "12"
    ]
    model = train_language_id_model(
        spark.createDataFrame(rows, LABELLED_SCHEMA), context_bytes=96, steps=120
    )
    languages, scores, _ = model.predict(
        pa.array([prose(30, "new", letters) for letters in endings.values()])
    )
    assert (model.context_bytes, languages.tolist()) == (
        96,
        ["aa", "zz"],
    ) and scores.min() > 0.5


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float)
        for name, value in byte_gru.init_weights(3, 2, rng).items()
    }
    data = rng.integers(0, 4, (6, 3))
    mask = rng.random((6, 3)) < 0.8
    labels = np.array([0, 1, 1])

    def loss(overrides):
        probabilities = byte_gru.position_probabilities(weights | overrides, data)
        return -np.log(probabilities[labels, :, np.arange(3)].T)[mask].mean()

    for name, gradient in byte_gru.gradients(weights, data, mask, labels).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss({name: weights[name] + perturbation}) - loss(
            {name: weights[name] - perturbation}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    mixed_text = (
        prose(2000, 1, ALPHABETS["aa"]) + " " + prose(60_000, 2, ALPHABETS["zz"])
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 ² _ 😀", "und"),
        ("CAB", "aa"),
        ("CAB", "aa"),
        (mixed_text, "zz"),
    ]
    docs_df = spark.createDataFrame(cases, LABELLED_SCHEMA).withColumn(
        "Score", F.lit("x")
    )
    actual = identify_languages(docs_df, model).collect()
    assert model.languages == ("aa", "zz")
    assert [row.lang_pred for row in actual] == [lang for _, lang in cases]
    assert all(
        row.score == 0 if row.lang == "und" else 0.5 < row.score <= 1 for row in actual
    )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    untrained_model = train_language_id_model(empty_df)
    assert identify_languages(empty_df, untrained_model).collect() == []
    docs_df = spark.createDataFrame([("abc", "aa")], LABELLED_SCHEMA)
    assert identify_languages(docs_df, untrained_model).first()[2:] == ("und", 0, 0)


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = [(f"t{i}", "common") for i in range(900)] + [
        (f"r{i}", "rare") for i in range(8)
    ] * 100
    df = spark.createDataFrame(rows, "text string, label string").withColumn(
        "text_hash", F.xxhash64("text")
    )
    examples_df = df.select("text_hash", "label", F.lit(10).alias("size"))
    sample = balanced_sample(examples_df, df.drop("label"), 50, 400).to_pylist()
    assert len({row["text"] for row in sample}) == len(sample) == 40
    assert [row["population"] for row in sample if row["text"].startswith("r")] == [
        8
    ] * 8


def test_text_exceeding_sample_budget_does_not_displace_others(spark):
    df = spark.range(106).selectExpr(
        "string(id) AS text", "xxhash64(id) AS text_hash", "'one' AS label", "id"
    )
    examples_df = df.select(
        "text_hash", "label", F.when(F.col("id") < 6, 9000).otherwise(10).alias("size")
    )
    sizes = balanced_sample(examples_df, df.select("text_hash", "text"), 200, 24_000)[
        "size"
    ].to_pylist()
    assert sorted(sizes) == [10] * 100 + [9000] * 2


def test_accuracy_on_held_out_documents(spark, data_root):
    expected = {
        row["doc_id"]: row["lang"]
        for row in read_input_rows(data_root, "documents", "sf0.01")
    }
    actual = jobs.document_languages(spark, str(data_root / "sf0.01")).collect()
    assert len(actual) == len(expected)
    assert (
        np.mean(
            [row.lang_pred == expected[row.doc_id] for row in actual if row.held_out]
        )
        >= 0.98
    )
