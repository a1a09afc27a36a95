"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

If two fingerprints are within a small Hamming distance, at least one of their halves is within half that distance.
Each half (segment) therefore gets its own hash table, which every fingerprint probes within a small Hamming ball.
Only distinct fingerprints are searched, so exact duplicates add no search cost.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelftalk.llm.arrays import to_utf8_bytes
from shelftalk.llm.frames import (
    map_text_batches,
    column,
    columns_except,
    row_hash,
    text_or_empty,
)
from shelftalk.llm.link_groups import connected_components
from shelftalk.operators.groups import first_per_key, top_per_key
from shelftalk.operators.joins import lookup_join
from shelftalk.workspace import Workspace, materialize

_SEED = 42
_SEGMENT_BITS = 32
_NUM_SEGMENTS = 64 // _SEGMENT_BITS
_SHINGLE_BATCH_SIZE = 1 << 15
_MAX_SUPPORTED_DISTANCE = 4


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def with_fingerprints(
    docs: DataFrame, text: str = "text", *, shingle_words: int = 3
) -> DataFrame:
    """Add a long ``fingerprint`` column with the 64-bit SimHash of the full text, replacing any existing one.

    A bit is set if it is set in the XXH64 of more than half the word shingles. Text is split on ASCII whitespace and
    only ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle; null texts and
    texts with no words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word; got {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> list:
        return [
            [_fingerprint(content, shingle_words) for content in to_utf8_bytes(texts)]
        ]

    return map_text_batches(docs, text, "fingerprint long", compute_fingerprints)


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return ``key``, ``fingerprint`` and ``component_id`` (the smallest key in its group) for each input row.

    Groups are connected components: two texts are linked if their fingerprints differ in at most ``max_distance``
    bits, so all texts with no words share a group. Keys do not affect linking and need not be unique. Null keys are
    ignored when choosing ``component_id``, so it is null if all keys in the group are null. Other columns are ignored,
    and empty input gives empty output.
    """
    keyed = docs.select(column(key).alias("key"), column(text).alias("text"))
    hashed = materialize(
        with_fingerprints(keyed, shingle_words=shingle_words).drop("text"),
        "fingerprints",
    )
    return group_fingerprints(hashed, max_distance).select(
        F.col("key").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all columns unchanged.

    The row with the smallest key is kept, with nulls ordered last. Ties are broken by row content.
    """
    # Cast the identity to its materialized type so that the window and the join share a single shuffle of the text.
    identity_type = (
        f"struct<key: {docs.select(column(key)).dtypes[0][1]}, text_hash: long>"
    )
    id_cols = ["identity"]
    keyed = docs.select(
        F.struct(column(key), F.xxhash64(text_or_empty(text)))
        .cast(identity_type)
        .alias("identity"),
        column(text).alias("text"),
        row_hash(docs).alias("content"),
        F.struct(*columns_except(docs)).alias("row"),
    )
    with Workspace(docs.sparkSession) as workspace:
        hashed = with_fingerprints(keyed, shingle_words=shingle_words).select(
            "identity", "identity.key", "fingerprint"
        )
        members = group_fingerprints(
            workspace.keep(hashed, "fingerprints"), max_distance
        )
        candidates = members.select(
            "root", "identity", F.col("key").isNull().alias("unnamed")
        )
        keep_ids = materialize(
            first_per_key(candidates, ["root"], ["unnamed", "identity"]).select(
                id_cols
            ),
            "winners",
        )
    deduplicated = top_per_key(keyed.drop("text"), id_cols, ["content"], 1)
    return deduplicated.join(keep_ids, id_cols, "left_semi").select("row.*")


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 32
) -> DataFrame:
    """Add each group's minimum ``key`` as ``component_id`` and its minimum ``fingerprint`` as ``root``.

    ``fingerprints`` must already be materialized. Buckets larger than ``max_bucket_size`` are treated as skewed and
    resolved without pairwise comparison; this setting does not affect the result.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must be between 0 and {_MAX_SUPPORTED_DISTANCE} bits; got {max_distance}"
        )
    with Workspace(fingerprints.sparkSession) as workspace:
        distinct = workspace.keep(
            fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key")),
            "distinct",
        )
        edges = _find_edges(
            distinct.select("fingerprint"), max_distance, max_bucket_size, workspace
        )
        roots = connected_components(edges, workspace).toDF("fingerprint", "root")
        with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        component_ids = with_roots.groupBy("root").agg(
            F.min("key").alias("component_id")
        )
        groups = materialize(
            lookup_join(with_roots.drop("key"), component_ids, ["root"]), "groups"
        )
    return lookup_join(fingerprints, groups, ["fingerprint"])


def _hamming_ball_masks(num_bits: int, radius: int) -> Column:
    """Return an array of all XOR masks that flip at most ``radius`` of the lowest ``num_bits`` bits."""
    masks = [
        sum(1 << bit for bit in flips)
        for n in range(radius + 1)
        for flips in combinations(range(num_bits), n)
    ]
    signed_masks = np.array(masks, np.uint64).view(np.int64)
    return F.expr(
        f"CAST(array({', '.join(f'{mask}L' for mask in signed_masks)}) AS array<long>)"
    )


def _bucket_key(segment: int) -> Column:
    """Return the bucket key: the segment index in the high bits, followed by that segment of the fingerprint."""
    value = F.shiftrightunsigned("fingerprint", segment * _SEGMENT_BITS).bitwiseAND(
        (1 << _SEGMENT_BITS) - 1
    )
    return value + (segment << _SEGMENT_BITS)


def _probed_buckets(segment: int, max_distance: int) -> Column:
    """Return the buckets to probe within a segment's Hamming ball.

    Buckets with a higher key are skipped because their members probe in the opposite direction. The radii are the
    smallest for which a pair outside every ball differs in more than ``max_distance`` bits.
    """
    own_bucket = _bucket_key(segment)
    masks = _hamming_ball_masks(
        _SEGMENT_BITS, (max_distance - segment) // _NUM_SEGMENTS
    )
    return F.filter(
        F.transform(masks, lambda mask: own_bucket.bitwiseXOR(mask)),
        lambda bucket: bucket <= own_bucket,
    )


def _find_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_bucket_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return verified edges ``(a, b)`` with the same connected components as all pairs within ``max_distance``."""
    segments = range(_NUM_SEGMENTS)
    index = fingerprints.select(
        "fingerprint", F.explode(F.array(*map(_bucket_key, segments)))
    ).toDF("b", "bucket")
    probe_buckets = F.concat(
        *(_probed_buckets(segment, max_distance) for segment in segments)
    )
    probes = fingerprints.select("fingerprint", F.explode(probe_buckets)).toDF(
        "a", "bucket"
    )

    skewed = workspace.keep(
        index.groupBy("bucket")
        .count()
        .filter(F.col("count") > max_bucket_size)
        .select("bucket"),
        "crowded",
    )
    # Replace each skewed bucket with one placeholder row (null fingerprint), so a probe matches it only once.
    entries = lookup_join(index, skewed, ["bucket"], "left_anti").unionByName(
        skewed, allowMissingColumns=True
    )
    is_near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_distance)
    is_skewed = F.col("b").isNull()
    matches = workspace.keep(
        lookup_join(probes, entries, ["bucket"])
        .filter(is_near | is_skewed)
        .select("a", "b"),
        "matches",
    )
    skewed_edges = _find_edges_by_midpoints(
        matches.filter(is_skewed).select("a").distinct(), max_distance
    )
    return matches.unionByName(skewed_edges).filter(is_near)


def _find_edges_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges between the fingerprints in column ``a`` at a fixed cost per row, however densely they cluster.

    Two fingerprints are within ``max_distance`` if and only if their Hamming balls of half that radius intersect.
    Each fingerprint whose ball contains a midpoint is linked to one representative for it, avoiding all-pairs edges.
    """

    def explode_ball(radius: int) -> DataFrame:
        masks = fingerprints.select(
            "a", F.explode(_hamming_ball_masks(64, radius)).alias("mask")
        )
        return masks.select("a", F.col("a").bitwiseXOR(F.col("mask")).alias("point"))

    representatives = (
        explode_ball(max_distance // 2).groupBy("point").agg(F.min("a").alias("b"))
    )
    return (
        explode_ball(max_distance - max_distance // 2)
        .join(representatives, "point")
        .select("a", "b")
    )
