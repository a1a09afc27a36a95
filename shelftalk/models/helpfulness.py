"""Predict whether readers will like a review, using logistic regression on features available at posting time."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.functions.cells import given, has_value
from shelftalk.records import STAR_VALUES
from shelftalk.sites import SITE_CODES

_REGULARISATION = 1e-3
_TOLERANCE = 1e-4


def text_features() -> dict[str, Column]:
    """Return the title and comment features, so that the raw text columns can be dropped right after the scan."""
    return {
        "comment_length": F.zeroifnull(F.length(given(F.col("comment")))),
        "has_title": has_value(F.col("comment_title")),
    }


def _feature_vector() -> Column:
    length = F.col("comment_length")
    verified = F.col("verified")
    features = [
        F.log1p(length),
        length > 0,
        F.col("has_title"),
        verified,
        ~verified,
        *(F.col("stars") == value for value in STAR_VALUES),
        *(F.col("source") == code for code in SITE_CODES),
    ]
    return array_to_vector(
        F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))
    )


def predict_liked(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Train on the boolean label ``liked`` in ``train_df`` and add its predicted ``probability`` to ``test_df``.

    Both inputs need ``source``, ``stars``, ``verified`` and the :func:`text_features` columns. If the training data
    does not contain both classes, every review gets the Laplace-smoothed positive rate.
    """
    row_count, liked_count = train_df.agg(F.count("*"), F.count_if("liked")).first()
    if liked_count in (0, row_count):
        return test_df.withColumn(
            "probability", F.lit((liked_count + 1) / (row_count + 2))
        )
    features = _feature_vector().alias("features")
    estimator = LogisticRegression(regParam=_REGULARISATION, tol=_TOLERANCE)
    model = estimator.fit(
        train_df.select(features, F.col("liked").cast("double").alias("label"))
    )
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(test_df.select("*", features)).select(
        *test_df.columns, probability
    )
