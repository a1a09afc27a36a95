"""Discover themes in comments without a predefined word list.

A theme is a cluster of topic words that co-occur in comments, such as parcel, courier and delivery.
Sentiment words also co-occur, so they are filtered out first: they are the words whose comments have an
unusual rating distribution. Stop words join no theme, because they do not correlate with any particular word
after controlling for comment length.

Word counts, word pairs and themes are all DataFrames, so there is no limit on the number of words or themes.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelftalk.operators.components import connected_components
from shelftalk.operators.groups import top_per_key
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ordering import with_row_numbers
from shelftalk.records import STAR_VALUES
from shelftalk.schemas import LINEAGE_KEY
from shelftalk.workspace import Workspace, materialize

_TOPIC_WORD_PATTERN = r"\A\p{L}{3,}\z"


class ThemeSettings(NamedTuple):
    """Parameters for theme discovery."""

    min_theme_words: int = 3
    min_comments_per_word: int = 8
    # Total variation distance from the overall rating distribution at which a word counts as a sentiment word.
    opinion_distance: float = 0.1
    # Minimum correlation for an edge between two words.
    min_correlation: float = 0.1
    # A word is linked to its nearest neighbor and to its mutual k-nearest neighbors, with this value as k.
    partners: int = 4
    # Longer comments are split into chunks of this size, since distant words are unlikely to share a topic.
    part_words: int = 100
    typical_words: int = 20


DEFAULT_SETTINGS = ThemeSettings()


class Themes(NamedTuple):
    """The ``theme_id`` of each ``word``, and each theme's top ``theme_words``, most frequent first.

    Themes are numbered from 1 in descending order of frequency.
    """

    members: DataFrame
    labels: DataFrame

    def attach(self, comments: DataFrame) -> DataFrame:
        """Add the map column ``themes``, from each of a comment's ``words`` that has a theme to its theme id."""
        comment_words = comments.select(
            *LINEAGE_KEY, F.explode(F.array_distinct("words")).alias("word")
        )
        theme_map = F.map_from_entries(F.collect_set(F.struct("word", "theme_id")))
        comment_themes = (
            lookup_join(comment_words, self.members, ["word"])
            .groupBy(*LINEAGE_KEY)
            .agg(theme_map.alias("themes"))
        )
        return comments.join(comment_themes, LINEAGE_KEY, "left")


def _parts(comments: DataFrame, chunk_size: int) -> DataFrame:
    """Deduplicate comments, split them into chunks, and return each chunk's distinct ``words`` and log ``length``."""
    # Deduplicate so that a text posted many times by a campaign does not form its own theme.
    deduplicated = comments.groupBy("words").agg(F.max("stars").alias("stars"))
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(chunk_size)
    )
    chunk = F.slice("words", F.col("start"), chunk_size)
    return deduplicated.withColumn("start", F.explode(starts)).select(
        "stars",
        F.array_distinct(chunk).alias("words"),
        F.log1p(F.size(chunk)).alias("length"),
        F.monotonically_increasing_id().alias("part"),
    )


def _star_counts() -> list[Column]:
    return [F.count_if(F.col("stars") == value) for value in STAR_VALUES]


def _select_topic_words(
    occurrences: DataFrame, corpus_stats: Row, settings: ThemeSettings
) -> DataFrame:
    """Return the sentiment-neutral words, with their count (``uses``) and covariance with standardized chunk length."""
    expected_shares = [
        count / max(sum(corpus_stats.stars), 1) for count in corpus_stats.stars
    ]
    rated_count = F.count("stars")
    deviations = (
        F.abs(F.try_divide(observed, rated_count) - expected)
        for observed, expected in zip(_star_counts(), expected_shares, strict=True)
    )
    # Subtract sampling noise: a rare word deviates from the overall distribution by about 1 / sqrt(count) by chance.
    distance = sum(deviations) / 2 - F.try_divide(F.lit(1), F.sqrt(rated_count))
    length_zscore = (F.col("length") - corpus_stats.mean_length) / max(
        corpus_stats.length_spread, 1e-9
    )
    return (
        occurrences.filter(F.col("word").rlike(_TOPIC_WORD_PATTERN))
        .groupBy("word")
        .agg(
            F.count("*").alias("uses"),
            (F.sum(length_zscore) / corpus_stats.parts).alias("with_length"),
            F.zeroifnull(distance).alias("distance"),
        )
        .filter(
            (F.col("uses") >= settings.min_comments_per_word)
            & (F.col("distance") < settings.opinion_distance)
        )
        .drop("distance")
    )


def _compute_word_correlations(
    occurrences: DataFrame, topic_words: DataFrame, num_chunks: int
) -> DataFrame:
    """Compute ``similarity`` for co-occurring words ``a`` and ``b``: their correlation, controlling for chunk length."""
    chunk_words = (
        lookup_join(occurrences, topic_words, ["word"], "left_semi")
        .groupBy("part")
        .agg(F.collect_list("word").alias("words"))
    )
    pairs = chunk_words.select("words", F.explode("words").alias("a")).select(
        "a", F.explode("words").alias("b")
    )
    pairs = pairs.filter(F.col("a") < F.col("b")).groupBy("a", "b").count()
    for side in "ab":
        pairs = lookup_join(
            pairs, topic_words.toDF(side, f"uses_{side}", f"with_length_{side}"), [side]
        )

    def residual_stddev(side: str) -> Column:
        share = F.col(f"uses_{side}") / num_chunks
        return F.sqrt(
            F.greatest(
                share * (1 - share) - F.col(f"with_length_{side}") ** 2, F.lit(1e-15)
            )
        )

    count_product = F.col("uses_a").cast("double") * F.col("uses_b")
    covariance = (F.col("count") - count_product / num_chunks) / num_chunks - F.col(
        "with_length_a"
    ) * F.col("with_length_b")
    # Rare words correlate strongly after only one or two co-occurrences, so subtract that contribution.
    similarity = covariance / (
        residual_stddev("a") * residual_stddev("b")
    ) - 2 / F.sqrt(count_product)
    return pairs.select("a", "b", similarity.alias("similarity"))


def _select_theme_edges(pairs: DataFrame, num_neighbors: int) -> DataFrame:
    """Keep nearest-neighbor and mutual k-nearest-neighbor pairs, so that a weak one-sided link cannot merge two themes."""
    directed_pairs = pairs.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("word", "other"), "similarity"
    )
    return (
        top_per_key(
            directed_pairs, ["word"], [F.desc("similarity"), "other"], num_neighbors
        )
        .groupBy(
            F.least("word", "other").alias("a"), F.greatest("word", "other").alias("b")
        )
        .agg(((F.count("*") == 2) | (F.min("place") == 1)).alias("holds"))
        .filter("holds")
    )


def find_themes(
    comments: DataFrame, settings: ThemeSettings = DEFAULT_SETTINGS
) -> Themes:
    """Discover themes from the array column ``words`` and the nullable ``stars``. Small inputs may yield no themes."""
    with Workspace(comments.sparkSession) as workspace:
        chunks = workspace.keep(_parts(comments, settings.part_words), "parts")
        corpus_stats = chunks.agg(
            F.greatest(F.count("*"), F.lit(1)).alias("parts"),
            F.zeroifnull(F.avg("length")).alias("mean_length"),
            F.zeroifnull(F.stddev_pop("length")).alias("length_spread"),
            F.array(*_star_counts()).alias("stars"),
        ).first()
        occurrences = chunks.select(
            "part", "stars", "length", F.explode("words").alias("word")
        )
        topic_words = workspace.keep(
            _select_topic_words(occurrences, corpus_stats, settings), "subjects"
        )
        min_similarity = max(
            settings.min_correlation, 3 / math.sqrt(corpus_stats.parts)
        )
        pairs = _compute_word_correlations(
            occurrences, topic_words, corpus_stats.parts
        ).filter(F.col("similarity") >= min_similarity)
        components = connected_components(
            _select_theme_edges(pairs, settings.partners), workspace
        ).toDF("word", "label")
        clustered_words = workspace.keep(
            components.join(topic_words, "word"), "grouped"
        )

        cluster_sizes = clustered_words.groupBy("label").agg(
            F.count("*").alias("size"), (-F.sum("uses")).alias("rarity")
        )
        large_clusters = cluster_sizes.filter(
            F.col("size") >= settings.min_theme_words
        ).select("label", "rarity")
        theme_ids = with_row_numbers(
            large_clusters, "number", keys=[], order=["rarity", "label"]
        )
        theme_words = lookup_join(clustered_words, theme_ids, ["label"]).withColumn(
            "theme_id", F.col("number").cast("int")
        )
        members = materialize(
            theme_words.select("word", "uses", "theme_id"), "theme-words"
        )
    top_words = top_per_key(
        members, ["theme_id"], [F.desc("uses"), "word"], settings.typical_words
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    labels = materialize(
        top_words.groupBy("theme_id").agg(sorted_words.alias("theme_words")), "themes"
    )
    return Themes(members.drop("uses"), labels)
