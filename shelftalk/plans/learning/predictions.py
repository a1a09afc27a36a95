"""Predict star ratings and helpfulness. To avoid label leakage, no review is scored by a model trained on it."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.models.comments import tokenize_comments
from shelftalk.models.helpfulness import predict_liked, text_features
from shelftalk.models.stars import (
    fit_regression,
    fit_star_model,
    predicted_stars,
    build_vectorizer,
    with_terms,
)
from shelftalk.operators.partitions import union_all
from shelftalk.records import distinct_reviews, filter_with_product, star_totals
from shelftalk.schemas import LINEAGE_KEY, PRODUCT_KEY
from shelftalk.sources.store import read_committed_reviews
from shelftalk.sources.tables import publish
from shelftalk.workspace import materialize, generate_output_path

DEFAULT_TRAIN_BEFORE = date(2024, 6, 1)
# az omits zero counts, so its reviews with no likes are indistinguishable from those with missing vote data.
_SITES_SHOWING_ZERO_LIKES = ("hb", "n11", "ty")


def _is_training_row(label_col: str, train_before: date) -> Column:
    """Return whether a review is labeled and dated before ``train_before``. Never null."""
    return F.col(label_col).isNotNull() & (
        F.col("review_date") < F.lit(train_before)
    ).eqNullSafe(True)


def predict_stars(
    reviews: DataFrame, model_dir: str, train_before: date = DEFAULT_TRAIN_BEFORE
) -> DataFrame:
    """Train on rated comments dated before ``train_before``, save the model, and score the rest with the saved model."""
    comments = with_terms(tokenize_comments(reviews, "source", "stars", "review_date"))
    is_training = _is_training_row("stars", train_before)
    fit_star_model(comments.filter(is_training)).save(model_dir)
    predictions = PipelineModel.load(model_dir).transform(comments.filter(~is_training))
    return predictions.select(
        *LINEAGE_KEY, "source", "stars", predicted_stars().alias("predicted_stars")
    )


def rating_from_text(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train a model to predict stars from comment text, and score the held-out reviews."""
    return predict_stars(
        read_committed_reviews(spark, data_dir),
        model_dir or generate_output_path(spark, "star-model"),
    )


def rate_products_by_text(reviews: DataFrame, num_folds: int = 3) -> DataFrame:
    """Predict each product's rating from comment text alone, alongside the actual stars of those reviews.

    Products are hashed into folds, and each fold is scored by a model trained on the other folds, so a product's
    own stars cannot leak into its ``text_rating``.
    """
    comments = with_terms(
        tokenize_comments(filter_with_product(reviews), *PRODUCT_KEY, "stars")
    )
    vectors = (
        build_vectorizer().transform(comments).select(*PRODUCT_KEY, "stars", "features")
    )
    vectors = materialize(vectors, "comment-vectors")
    fold = F.pmod(F.xxhash64(*PRODUCT_KEY), num_folds)

    def score_fold(fold_index: int) -> DataFrame:
        return fit_regression(vectors.filter(fold != fold_index)).transform(
            vectors.filter(fold == fold_index)
        )

    return (
        union_all(map(score_fold, range(num_folds)))
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.count("*").alias("comment_count"),
            *star_totals(),
            F.avg(predicted_stars()).alias("text_rating")
        )
    )


def product_text_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each product's rating as predicted from its review text."""
    return publish(
        rate_products_by_text(read_committed_reviews(spark, data_dir)),
        "text-rating",
        output_dir,
    )


def predict_helpfulness(
    reviews: DataFrame, train_before: date = DEFAULT_TRAIN_BEFORE
) -> DataFrame:
    """Train on labeled reviews dated before ``train_before``, and predict the ``probability`` of a like for the rest."""
    feature_cols = text_features()
    featurized = reviews.filter(
        F.col("source").isin(*_SITES_SHOWING_ZERO_LIKES)
    ).withColumns(feature_cols)
    examples = materialize(
        distinct_reviews(
            featurized,
            "source",
            "review_date",
            "stars",
            "verified",
            "likes",
            *feature_cols
        ).drop("review_id"),
        "examples",
    ).withColumn("liked", F.col("likes") > 0)
    is_training = _is_training_row("liked", train_before)
    predictions = predict_liked(
        examples.filter(is_training), examples.filter(~is_training)
    )
    return predictions.select(*LINEAGE_KEY, "source", "liked", "probability")


def helpful_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new review gets a like, to rank reviews that have no votes yet."""
    return predict_helpfulness(read_committed_reviews(spark, data_dir))
