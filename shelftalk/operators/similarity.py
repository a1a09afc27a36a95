"""An exact Jaccard similarity self-join of word sets that avoids comparing every pair with a word in common.

A short set can only be similar to one of its supersets, so those pairs come from an equi-join on subsets,
which has no false positives. Longer sets are sorted rarest word first; two that overlap enough must then share
two words in their prefixes (the generalised prefix filter of Wang, Li and Feng, SIGMOD 2012).
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.functions.text import digest
from shelftalk.operators.joins import lookup_join, salted_join
from shelftalk.workspace import materialize

# Wildcard side for a set that can be paired with any other set.
_ANY_SIDE = "*"


def find_similar_sets(
    sets_df: DataFrame, threshold: float, sides: Sequence[str] = ()
) -> DataFrame:
    """Return the pairs of distinct sets whose Jaccard similarity is at least ``threshold``, between 0.5 and 1.

    ``sets_df`` has one row per set, with its sorted words joined by spaces in the ``name`` column.
    Returns ``name_a``, ``name_b`` and ``similarity``, one row per unordered pair.

    If ``sides`` is given, the array column ``sides`` lists the sides on which each set occurs. Two sets that occur
    only on the same single side are never paired, and are not generated as candidates either.
    """
    least = Fraction(str(threshold))
    if not Fraction(1, 2) < least < 1:
        raise ValueError(
            f"the threshold must be above 0.5 and below 1; got {threshold}"
        )
    # Up to this size, replacing a single word already drops the similarity below the threshold.
    max_short_size = math.ceil((1 + least) / (1 - least)) - 1
    side = (
        F.when(F.size("sides") == 1, F.get("sides", 0)).otherwise(_ANY_SIDE)
        if sides
        else F.lit(_ANY_SIDE)
    )
    words = F.split("name", " ")
    tokenized_df = sets_df.select(
        "name", side.alias("side"), words.alias("words"), F.size(words).alias("size")
    )
    long_pairs_df = _find_overlapping_pairs(
        tokenized_df.filter(F.col("size") > max_short_size), least, sides
    )
    return _find_subset_pairs(tokenized_df, least, max_short_size).unionByName(
        long_pairs_df
    )


def _can_pair_sides(side: Column, other: Column) -> Column:
    return (side != other) | (side == _ANY_SIDE)


def _meets_threshold(
    intersection_size: Column, union_size: Column, least: Fraction
) -> Column:
    return intersection_size * least.denominator >= union_size * least.numerator


def _find_subset_pairs(
    sets_df: DataFrame, least: Fraction, max_short_size: int
) -> DataFrame:
    """Find similar pairs whose smaller set is short, and therefore equals the larger set minus one or two words."""
    size = F.col("size")
    first_word = F.col("first")
    second_word = F.col("second")
    subset = F.array_except("words", F.array(first_word, second_word))
    second_word_choices = F.when(
        _meets_threshold(size - 2, size, least), F.col("words")
    ).otherwise(F.array(first_word))
    subsets_df = (
        sets_df.filter(size <= max_short_size + 2)
        .withColumn("first", F.explode("words"))
        .withColumn("second", F.explode(second_word_choices))
        .filter(
            (first_word <= second_word)
            & (F.size(subset) <= max_short_size)
            & _meets_threshold(F.size(subset), size, least)
        )
        .select(F.array_join(subset, " "), "name", F.size(subset) / size, "side")
        .toDF("name_a", "name_b", "similarity", "side_b")
    )
    matched_df = lookup_join(
        subsets_df, sets_df.select("name", "side").toDF("name_a", "side_a"), ["name_a"]
    )
    return matched_df.filter(_can_pair_sides(F.col("side_a"), F.col("side_b"))).select(
        "name_a", "name_b", "similarity"
    )


def _candidates(ordered: DataFrame, least: Fraction, sides: Sequence[str]) -> DataFrame:
    """Pair sets that share a signature. The target side is part of the join key, and hot signatures are salted."""
    other_sides = F.filter(
        F.lit([*sides, _ANY_SIDE]),
        lambda other: _can_pair_sides(F.col("side_a"), other),
    )
    smaller_df = _generate_signatures(ordered, 2 * least / (1 + least)).toDF(
        "signature", "id_a", "size_a", "side_a"
    )
    larger_df = _generate_signatures(ordered, least).toDF(
        "signature", "id_b", "size_b", "side_b"
    )
    return salted_join(
        smaller_df.withColumn("side_b", F.explode(other_sides)),
        larger_df,
        ["signature", "side_b"],
    )


def _find_overlapping_pairs(
    sets_df: DataFrame, least: Fraction, sides: Sequence[str]
) -> DataFrame:
    """Find similar pairs among long sets: generate candidates by signature, then verify their exact similarity."""
    ordered = materialize(_sort_words_by_frequency(sets_df), "word-sets")
    size_a, size_b = F.col("size_a"), F.col("size_b")
    pairs_df = (
        _candidates(ordered, least, sides)
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (F.col("id_a") < F.col("id_b")))
        )
        .filter(_meets_threshold(size_a, size_b, least))
        .select("id_a", "id_b")
        .distinct()
    )
    for suffix in ("a", "b"):
        pairs_df = lookup_join(
            pairs_df,
            ordered.select("id", "words").toDF(f"id_{suffix}", f"words_{suffix}"),
            [f"id_{suffix}"],
        )
    intersection_size = F.size(F.array_intersect("words_a", "words_b"))
    union_size = F.size("words_a") + F.size("words_b") - intersection_size
    name_cols = (
        F.array_join(F.sort_array(f"words_{suffix}"), " ").alias(f"name_{suffix}")
        for suffix in ("a", "b")
    )
    return pairs_df.filter(
        _meets_threshold(intersection_size, union_size, least)
    ).select(*name_cols, (intersection_size / union_size).alias("similarity"))


def _sort_words_by_frequency(sets_df: DataFrame) -> DataFrame:
    """Return each set's ``id``, ``size``, ``side`` and ``words``, with words sorted by ascending document frequency."""
    words_df = sets_df.select(
        digest(F.col("name")).alias("id"),
        "size",
        "side",
        F.explode("words").alias("word"),
    )
    frequency_df = words_df.groupBy("word").agg(F.count("*").alias("sets"))
    sorted_words = F.sort_array(F.collect_list(F.struct("sets", "word")))["word"]
    return (
        lookup_join(words_df, frequency_df, ["word"])
        .groupBy("id", "size", "side")
        .agg(sorted_words.alias("words"))
    )


def _generate_signatures(ordered: DataFrame, min_overlap_ratio: Fraction) -> DataFrame:
    """Hash each word pair in a set's prefix. Any set with ``min_overlap_ratio`` of its words shares at least one pair."""
    size = F.col("size")
    min_overlap = F.ceil(
        size * min_overlap_ratio.numerator / min_overlap_ratio.denominator
    )
    return (
        ordered.select(
            "id",
            size,
            "side",
            F.slice("words", 1, (size - min_overlap + 2).cast("int")).alias("prefix"),
        )
        .select("*", F.posexplode("prefix").alias("at", "first"))
        .select(
            "*",
            F.explode(F.slice("prefix", F.col("at") + 2, F.size("prefix"))).alias(
                "second"
            ),
        )
        .select(F.xxhash64("first", "second").alias("signature"), "id", size, "side")
    )
