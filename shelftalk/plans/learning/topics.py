"""Topic modeling of reviews and aspect-based product ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.functions.text import words
from shelftalk.models.comments import tokenize_comments
from shelftalk.models.stars import fit_star_model, predicted_stars, with_terms
from shelftalk.models.themes import DEFAULT_SETTINGS, ThemeSettings, find_themes
from shelftalk.operators.joins import lookup_join
from shelftalk.records import filter_with_product
from shelftalk.schemas import LINEAGE_KEY, PRODUCT_KEY
from shelftalk.sources.store import read_committed_reviews
from shelftalk.workspace import materialize

_CLAUSE_DELIMITER_PATTERN = r"[.,;!?\r\n]+"


def assign_topics(
    reviews: DataFrame, settings: ThemeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Discover themes and assign each review with a comment to the theme whose words it uses most.

    ``topic_words`` are that theme's top words, and ``topic_share`` is its fraction of the comment's theme words.
    Ties go to the more common theme. The three topic columns are null if the comment matches no theme.
    """
    comments = tokenize_comments(reviews, *PRODUCT_KEY, "stars")
    themes = find_themes(comments, settings)
    tokens = comments.select(*LINEAGE_KEY, F.explode("words").alias("word"))
    mention_counts = (
        lookup_join(tokens, themes.members, ["word"])
        .groupBy(*LINEAGE_KEY, "theme_id")
        .count()
    )
    dominant_topics = mention_counts.groupBy(*LINEAGE_KEY).agg(
        F.max_by("theme_id", F.struct("count", -F.col("theme_id"))).alias("topic_id"),
        (F.max("count") / F.sum("count")).alias("topic_share"),
    )
    assigned = comments.join(dominant_topics, LINEAGE_KEY, "left")
    labeled = lookup_join(
        assigned, themes.labels.toDF("topic_id", "topic_words"), ["topic_id"], "left"
    )
    return labeled.select(
        *LINEAGE_KEY, *PRODUCT_KEY, "topic_id", "topic_words", "topic_share"
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's dominant theme and that theme's top words."""
    return assign_topics(read_committed_reviews(spark, data_dir))


def extract_aspect_passages(comments: DataFrame) -> DataFrame:
    """Return one row per mention of a comment's ``themes``, with its ``aspect_id`` and the passage's ``words``.

    A passage runs from the mention to the next one or to the end of the clause. Words that precede a clause's
    first mention are included in that mention's passage.
    """
    clause, mentions = F.col("clause"), F.col("marks")

    def tag_word(word: Column, index: Column) -> Column:
        return F.struct(
            F.try_element_at("themes", word).alias("aspect_id"), (index + 1).alias("at")
        )

    def build_passage(mention: Column, index: Column) -> Column:
        prefix = F.slice(clause, 1, F.when(index == 0, mention["at"] - 1).otherwise(0))
        end = F.coalesce(F.get(mentions, index + 1)["at"] - 1, F.size(clause))
        passage_words = F.concat(
            prefix, F.slice(clause, mention["at"] + 1, end - mention["at"])
        )
        return F.struct(
            mention["aspect_id"].alias("aspect_id"), passage_words.alias("words")
        )

    passthrough_cols = [
        name for name in comments.columns if name not in ("comment", "words", "themes")
    ]
    return (
        comments.withColumn(
            "clause",
            F.explode(
                F.transform(F.split("comment", _CLAUSE_DELIMITER_PATTERN), words)
            ),
        )
        .withColumn(
            "marks",
            F.filter(
                F.transform(clause, tag_word), lambda tag: tag["aspect_id"].isNotNull()
            ),
        )
        .select(*passthrough_cols, F.inline(F.transform(mentions, build_passage)))
    )


def rate_aspects(
    reviews: DataFrame, settings: ThemeSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rate each product from 1 to 5 on every discovered theme that its comments mention.

    Each passage is scored independently, so "delivery was great, the motor is awful" raises one aspect
    and lowers another. The model is trained on single-theme reviews, whose stars can be attributed to that theme.
    Reviews are weighted equally in ``aspect_rating``; ``mean_stars`` is their mean overall rating.
    """
    comments = tokenize_comments(
        filter_with_product(reviews), *PRODUCT_KEY, "stars", "comment"
    )
    themes = find_themes(comments, settings)
    tagged_comments = themes.attach(comments).withColumn(
        "one_theme", F.size(F.array_distinct(F.map_values("themes"))) == 1
    )
    passages = with_terms(
        materialize(extract_aspect_passages(tagged_comments), "passages")
    )
    ratings = (
        fit_star_model(passages.filter("one_theme"))
        .transform(passages)
        .groupBy(*LINEAGE_KEY, *PRODUCT_KEY, "aspect_id", "stars")
        .agg(F.count("*").alias("mentions"), F.avg(predicted_stars()).alias("score"))
        .groupBy(*PRODUCT_KEY, "aspect_id")
        .agg(
            F.count("*").alias("review_count"),
            F.sum("mentions").alias("mention_count"),
            F.avg("score").alias("aspect_rating"),
            F.avg("stars").alias("mean_stars"),
        )
    )
    return lookup_join(
        ratings, themes.labels.toDF("aspect_id", "aspect_words"), ["aspect_id"]
    ).select(
        *PRODUCT_KEY,
        "aspect_id",
        "aspect_words",
        "review_count",
        "mention_count",
        "aspect_rating",
        "mean_stars"
    )


def aspect_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's rating on aspects learned from the comments, such as delivery or noise."""
    return rate_aspects(read_committed_reviews(spark, data_dir))
