"""Predict star ratings from text, using ridge regression on unigrams and bigrams.

Bigrams let the model capture negation, as in "kötü değil" (not bad). Terms are hashed, so there is no vocabulary to
build or truncate. Input texts are tokenized in the array column ``words``.
"""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, Normalizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.functions.text import bigrams
from shelftalk.records import STAR_VALUES

TERM_BUCKETS = 1 << 17
NEUTRAL_STARS = 3.0
_RIDGE_PENALTY = 1.0  # regularization strength, roughly in equivalent training rows
_SOLVER_PARAMS = {"solver": "l-bfgs", "maxIter": 15, "tol": 1e-3}


def with_terms(df: DataFrame) -> DataFrame:
    """Add the model's input column ``terms``: the distinct unigrams and bigrams of each text."""
    tokens = F.col("words")
    return df.withColumn("terms", F.array_union(tokens, bigrams(tokens)))


def build_vectorizer(num_buckets: int = TERM_BUCKETS) -> PipelineModel:
    """Build a pipeline that hashes ``terms`` into L2-normalized ``features`` vectors. It needs no fitting."""
    hashing_tf = HashingTF(
        numFeatures=num_buckets, binary=True, inputCol="terms", outputCol="present"
    )
    return PipelineModel(
        [hashing_tf, Normalizer(inputCol="present", outputCol="features")]
    )


def fit_regression(features_df: DataFrame) -> Transformer:
    """Fit a ridge regression of ``stars`` on ``features``. With no labeled rows, the ``prediction`` is a neutral rating."""
    train_df = features_df.select("stars", "features").dropna(subset="stars").persist()
    try:
        row_count = train_df.count()
        if not row_count:
            return SQLTransformer(
                statement=f"SELECT *, double({NEUTRAL_STARS}) AS prediction FROM __THIS__"
            )
        ridge = LinearRegression(
            labelCol="stars",
            regParam=_RIDGE_PENALTY / row_count,
            standardization=False,
            **_SOLVER_PARAMS,
        )
        return ridge.fit(train_df)
    finally:
        train_df.unpersist()


def fit_star_model(df: DataFrame, num_buckets: int = TERM_BUCKETS) -> PipelineModel:
    """Fit the full pipeline from ``terms`` to ``prediction`` and return a model that can be saved."""
    vectorizer = build_vectorizer(num_buckets)
    return PipelineModel([*vectorizer.stages, fit_regression(vectorizer.transform(df))])


def predicted_stars() -> Column:
    """Return the ``prediction`` column clamped to the star rating range."""
    return F.least(
        F.greatest("prediction", F.lit(min(STAR_VALUES))), F.lit(max(STAR_VALUES))
    )
