"""Test the ML models for holdout accuracy, label leakage and valid output with little or no training data."""

import random
from statistics import correlation

import numpy as np
import pytest

from shelftalk.plans.learning import predictions, topics
from tests.support.builders import review, make_reviews_df
from tests.support.cells import (
    parse_date_cell,
    grouped,
    has_value,
    get_latest_reviews,
    mean,
    product,
    stars_of,
    stored,
)
from tests.support.tables import assert_rows_equal, collect_rows

HOLDOUT_DATE = "2024-07-01"
# Vocabulary for generating synthetic comments.
TOPIC_WORDS = {
    "delivery": ["kargo", "kurye", "paket", "kutu"],
    "noise": ["ses", "motor", "fan", "uğultu"],
    "price": ["fiyat", "kupon", "taksit", "ücret"],
}
SENTIMENT_WORDS = {
    1: ["berbat", "rezalet", "bozuk"],
    5: ["harika", "mükemmel", "şahane"],
}
FILLER_WORDS = ["bugün", "evde", "sonra", "annem", "yine", "aslında"]


def generate_comment(rng, topic, stars):
    return ". ".join(
        f"{rng.choice(FILLER_WORDS)} {word} {rng.choice(SENTIMENT_WORDS[stars])}"
        for word in rng.sample(TOPIC_WORDS[topic], rng.choice([2, 3]))
    )


def generate_sentiment_reviews(count):
    rng = random.Random(5)
    labels = [(rng.choice(list(TOPIC_WORDS)), rng.choice([1, 5])) for _ in range(count)]
    return [
        review(f"p{i % 12}", stars, comment=generate_comment(rng, topic, stars))
        for i, (topic, stars) in enumerate(labels)
    ]


def generate_random_words(count):
    rng = random.Random(count)
    return ["".join(rng.choices("abcdefghjklmnoprstuvyz", k=8)) for _ in range(count)]


def is_in_training_period(row):
    review_date = parse_date_cell(row["source"], row["date"])
    return review_date is not None and review_date < predictions.DEFAULT_TRAIN_BEFORE


def test_predicted_stars_beat_training_mean_baseline(spark, sample, tmp_path):
    commented_reviews = [
        row
        for row in get_latest_reviews(stored(sample.rows)).values()
        if has_value(row["comment"])
    ]
    split = grouped(
        commented_reviews,
        lambda row: bool(stars_of(row) and is_in_training_period(row)),
    )
    result_df = predictions.rating_from_text(
        spark, sample.path, str(tmp_path / "model")
    )
    assert_rows_equal(
        result_df.drop("predicted_stars"),
        [row | {"stars": stars_of(row)} for row in split[False]],
    )
    assert (tmp_path / "model" / "metadata").exists()

    scored_rows = collect_rows(result_df)
    baseline = mean(map(stars_of, split[True]))
    assert all(1 <= row["predicted_stars"] <= 5 for row in scored_rows)
    rmse = (
        mean(
            (row["predicted_stars"] - row["stars"]) ** 2
            for row in scored_rows
            if row["stars"]
        )
        ** 0.5
    )
    assert (
        rmse
        <= 0.8
        * mean((baseline - row["stars"]) ** 2 for row in scored_rows if row["stars"])
        ** 0.5
    )


def test_predictions_depend_on_comment_not_label(spark, tmp_path):
    texts = ("ses berbat", "Harika!", "???")
    holdout = [
        review(stars=stars, comment=text, date=HOLDOUT_DATE)
        for text in texts
        for stars in (1, 5)
    ]
    result_df = predictions.predict_stars(
        make_reviews_df(spark, holdout + generate_sentiment_reviews(200)),
        str(tmp_path / "model"),
    )
    scores = [row.predicted_stars for row in result_df.orderBy("pos").collect()]
    (
        negative,
        negative_relabeled,
        positive,
        positive_relabeled,
        unknown,
        unknown_relabeled,
    ) = scores
    assert (negative, positive, unknown) == (
        negative_relabeled,
        positive_relabeled,
        unknown_relabeled,
    )
    assert negative < unknown < positive


@pytest.mark.parametrize(
    "training",
    [[], [review(comment="!!")], [review(comment="iyi"), review(comment="iyi")]],
)
def test_predicts_stars_with_little_or_no_training_data(spark, tmp_path, training):
    reviews_df = make_reviews_df(
        spark,
        [
            review(comment="iyi", date=HOLDOUT_DATE),
            review(comment="x", date=None),
            *training,
        ],
    )
    scores = [
        row.predicted_stars
        for row in predictions.predict_stars(
            reviews_df, str(tmp_path / "model")
        ).collect()
    ]
    assert len(scores) == 2
    assert all(1 <= score <= 5 for score in scores)


def test_rare_sentiment_word_affects_prediction(spark, tmp_path):
    rng = random.Random(6)
    common_words = generate_random_words(1200)
    filler_reviews = [
        review(stars=4, comment=" ".join(rng.sample(common_words, 30)))
        for _ in range(600)
    ]
    holdout = [
        review(comment=text, date=HOLDOUT_DATE) for text in ("felaket", "bilinmeyen")
    ]
    reviews_df = make_reviews_df(
        spark, holdout + filler_reviews + [review(stars=1, comment="felaket")] * 4
    )
    rare, unknown = (
        predictions.predict_stars(reviews_df, str(tmp_path / "model"))
        .orderBy("pos")
        .collect()
    )
    assert rare.predicted_stars < unknown.predicted_stars - 1


def test_text_ratings_correlate_with_mean_stars(spark, sample):
    commented_reviews = [
        row
        for row in get_latest_reviews(stored(sample.rows)).values()
        if has_value(row["comment"])
    ]
    reviews = [row for row in commented_reviews if row["product_url"] is not None]
    result_df = predictions.product_text_rating(spark, sample.path)
    expected = [
        {
            "source": source,
            "product_key": key,
            "comment_count": len(rows),
            "rated_count": sum(stars_of(row) is not None for row in rows),
            "mean_stars": mean(map(stars_of, rows)),
        }
        for (source, key), rows in grouped(reviews, product).items()
    ]
    assert_rows_equal(result_df.drop("text_rating"), expected)
    frequently_rated = [
        row for row in collect_rows(result_df) if row["rated_count"] >= 10
    ]
    assert (
        correlation(
            [row["text_rating"] for row in frequently_rated],
            [row["mean_stars"] for row in frequently_rated],
        )
        >= 0.8
    )


def test_product_labels_do_not_leak_into_its_text_rating(spark):
    def compute_text_rating(stars):
        reviews = (
            generate_sentiment_reviews(200)
            + [review("own", stars, comment="kargo harika benzersiz")] * 30
        )
        ratings_df = predictions.rate_products_by_text(make_reviews_df(spark, reviews))
        return (
            ratings_df.filter(ratings_df.product_key.endswith("own"))
            .first()
            .text_rating
        )

    assert compute_text_rating(1) == pytest.approx(compute_text_rating(5), abs=1e-9)


def test_helpfulness_ranks_liked_reviews_first(spark, sample):
    def get_liked_label(row):
        return (
            int(row["votes_like"]) > 0 if (row["votes_like"] or "").isdigit() else None
        )

    eligible_reviews = [
        row
        for row in get_latest_reviews(stored(sample.rows)).values()
        if row["source"] != "az"
    ]
    reviews = [row | {"liked": get_liked_label(row)} for row in eligible_reviews]
    result_df = predictions.helpful_review_model(spark, sample.path)
    assert_rows_equal(
        result_df.drop("probability"),
        [
            row
            for row in reviews
            if row["liked"] is None or not is_in_training_period(row)
        ],
    )

    rows_by_label = grouped(collect_rows(result_df), lambda row: row["liked"])
    positive_scores, negative_scores = (
        np.array([row["probability"] for row in rows_by_label[label]])
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.65


@pytest.mark.parametrize("votes", [[], ["0"], ["1", "2"], ["0", "3"]])
def test_helpfulness_ignores_holdout_votes_and_works_without_training_data(
    spark, votes
):
    holdout = [
        review(date=HOLDOUT_DATE, rating=None, votes_like=likes)
        for likes in ("0", "9", None)
    ]
    training = [review(votes_like=likes) for likes in votes]
    result_df = predictions.predict_helpfulness(
        make_reviews_df(spark, holdout + training)
    )
    (probability,) = {row.probability for row in result_df.collect()}
    assert 0 <= probability <= 1


def test_recovers_topics_and_excludes_sentiment_and_filler_words(spark):
    reviews = [
        review(comment="bugün harika"),
        review(comment="Kargo, SES ve motor"),
        review(),
        *generate_sentiment_reviews(600),
    ]
    actual = (
        topics.assign_topics(make_reviews_df(spark, reviews)).orderBy("pos").collect()
    )
    assert len(actual) == len(reviews) - 1
    assert {frozenset(row.topic_words) for row in actual[1:]} == set(
        map(frozenset, TOPIC_WORDS.values())
    )
    assert (actual[0].topic_id, actual[0].topic_words, actual[0].topic_share) == (
        None,
        None,
        None,
    )
    assert ("ses" in actual[1].topic_words, actual[1].topic_share) == (
        True,
        pytest.approx(2 / 3),
    )
    assert all(
        set(row.topic_words) & set(reviews[row.pos]["comment"].split())
        for row in actual[2:]
    )


def test_recovers_many_topics_with_rare_words(spark):
    rng = random.Random(7)
    filler_words = generate_random_words(520)
    topic_vocabulary = generate_random_words(64)
    expected_topics = [topic_vocabulary[i : i + 4] for i in range(0, 64, 4)]
    on_topic_docs = [
        rng.sample(topic, 3) + rng.sample(filler_words, 7)
        for topic in expected_topics
        for _ in range(30)
    ]
    docs = on_topic_docs + [rng.sample(filler_words, 10) for _ in range(2500)]
    actual = topics.assign_topics(
        make_reviews_df(spark, [review(comment=" ".join(tokens)) for tokens in docs])
    )
    actual = actual.filter(actual.pos < len(on_topic_docs)).collect()
    assert {row.topic_id for row in actual} == set(range(1, 17))
    assert all(
        set(expected_topics[row.pos // 30]) <= set(row.topic_words) for row in actual
    )


def test_topics_and_aspects_on_sample_data(spark, sample):
    commented_reviews = [
        row
        for row in get_latest_reviews(stored(sample.rows)).values()
        if has_value(row["comment"])
    ]
    actual = collect_rows(topics.review_topics(spark, sample.path))
    words_by_topic = {
        row["topic_id"]: set(row["topic_words"]) for row in actual if row["topic_id"]
    }
    assert len(actual) == len(commented_reviews)
    assert mean(row["topic_id"] is not None for row in actual) > 0.7
    assert (
        sum(
            bool(words & {"kargo", "fiyat", "servis"})
            for words in words_by_topic.values()
        )
        == 3
    )

    aspects = [
        row
        for row in collect_rows(topics.aspect_ratings(spark, sample.path))
        if row["mean_stars"]
    ]
    assert all(
        1 <= row["aspect_rating"] <= 5 and row["review_count"] <= row["mention_count"]
        for row in aspects
    )
    assert (
        correlation(
            [row["aspect_rating"] for row in aspects],
            [row["mean_stars"] for row in aspects],
        )
        > 0.5
    )


def test_product_aspects_are_rated_separately(spark):
    mixed_reviews = [
        review("mixed", 3, comment="Kargo harika motor berbat. Rezalet ses!")
    ] * 3
    ratings_df = topics.rate_aspects(
        make_reviews_df(spark, mixed_reviews + generate_sentiment_reviews(600))
    )
    actual = {
        min(row.aspect_words): row
        for row in ratings_df.filter(ratings_df.product_key.endswith("mixed")).collect()
    }
    assert {
        word: (row.review_count, row.mention_count, row.mean_stars)
        for word, row in actual.items()
    } == {
        "kargo": (3, 3, 3.0),
        "fan": (3, 6, 3.0),
    }
    assert actual["kargo"].aspect_rating > 4.5
    assert actual["fan"].aspect_rating < 1.5


@pytest.mark.parametrize(
    "reviews",
    [[], [review(comment="kargo iyi")], [review(comment="kargo kurye paket")] * 20],
)
def test_too_few_or_identical_comments_yield_no_topics(spark, reviews):
    reviews_df = make_reviews_df(spark, reviews)
    assert [row.topic_id for row in topics.assign_topics(reviews_df).collect()] == [
        None
    ] * len(reviews)
    assert topics.rate_aspects(reviews_df).isEmpty()
