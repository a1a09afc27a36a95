"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Rows are sorted by label and split into equal-sized shards, so a dominant label spans many shards and rare labels share
one. Each shard's :mod:`shelftalk.llm.sorted_lists` index is built once. An anchor first searches its label's shards for
positives, then all shards for negatives, with one score window per positive. The search runs in rounds and uses each
window's k-th score as a lower bound, so later shards terminate early and return only candidates for the top k.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.llm.exact_scores import (
    SCORE_SCHEMA,
    read_exact,
    score_columns,
    select_valid_vectors,
    to_integer_matrix,
)
from shelftalk.llm.frames import column
from shelftalk.llm.shard_index import ShardIndexes, plan_search_rounds
from shelftalk.llm.sorted_lists import SortedLists, ScoreWindow
from shelftalk.operators.groups import first_per_key, top_per_key
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.ordering import with_row_numbers
from shelftalk.operators.partitions import union_all
from shelftalk.workspace import Workspace, materialize, scratch_scope

_HITS_SCHEMA = f"anchor long, window long, key long, {SCORE_SCHEMA}"


class _Shard(NamedTuple):
    """Shard rows sorted by key. Each label has a contiguous range of row ``numbers``, which identifies its rows."""

    keys: np.ndarray
    numbers: np.ndarray
    vectors: np.ndarray
    lists: np.ndarray


@dataclass(frozen=True)
class _SearchSpec:
    """Search criteria: the top ``k`` same-label or other-label rows within the ``bounds`` of each reference score."""

    k: int
    own_label: bool
    bounds: Callable[[bytes | None], tuple]

    def search(self, arrays: dict, anchors: pa.Table) -> pa.Table:
        """Search one shard for a block of anchors and return the hits."""
        shard = _Shard(**arrays)
        index = SortedLists(shard.vectors, shard.lists)
        queries = to_integer_matrix(anchors["vector"], shard.vectors.shape[1])
        hit_ids, scores = [], []
        for anchor, query in zip(
            anchors.drop_columns("vector").to_pylist(), queries, strict=True
        ):
            windows = [
                ScoreWindow(*self.bounds(reference), self.k)
                for reference in anchor["references"]
            ]
            for window_idx, lower_bound in anchor["floors"] or ():
                windows[window_idx].low = read_exact(lower_bound)
            same_label = (shard.numbers >= anchor["first_number"]) & (
                shard.numbers <= anchor["last_number"]
            )
            index.fill(
                query,
                (same_label == self.own_label) & (shard.keys != anchor["key"]),
                windows,
            )
            for window_idx, window in enumerate(windows):
                hit_ids += [
                    (anchor["key"], window_idx, key) for key in shard.keys[window.rows]
                ]
                scores += window.scores.tolist()
        columns = dict(
            zip(
                ("anchor", "window", "key"),
                np.array(hit_ids, np.int64).reshape(-1, 3).T,
                strict=True,
            )
        )
        return pa.table(columns | score_columns(scores))


def _search_shards(
    spec: _SearchSpec,
    indexes: ShardIndexes,
    anchors: DataFrame,
    max_shards: int,
    block_rows: int,
) -> DataFrame:
    """Return each anchor's top rows per window, searching ``shard_count`` shards starting at ``first_shard``."""
    previous_hits = []
    bounded_anchors = anchors.withColumn(
        "floors", F.lit(None).cast("map<long, binary>")
    )
    for search_round in plan_search_rounds(max_shards):
        steps = F.sequence(
            F.lit(search_round.start),
            F.least(F.lit(search_round.stop), "shard_count") - 1,
        )
        shard = F.col("first_shard") + F.pmod(
            F.hash("key") + F.col("turn"), "shard_count"
        )
        queries = bounded_anchors.filter(
            F.col("shard_count") > search_round.start
        ).withColumn("turn", F.explode(steps))
        hits = indexes.visit(
            queries.withColumn("shard", shard), spec.search, _HITS_SCHEMA, block_rows
        )
        top_hits = top_per_key(
            union_all([*previous_hits, hits]),
            ["anchor", "window"],
            [F.desc("exact"), "key"],
            spec.k,
        )
        top_hits = materialize(top_hits, "hits")
        kth_hits = top_hits.filter(F.col("place") == spec.k).groupBy(
            F.col("anchor").alias("key")
        )
        lower_bounds = kth_hits.agg(
            F.map_from_entries(F.collect_list(F.struct("window", "exact"))).alias(
                "floors"
            )
        )
        previous_hits = [top_hits.drop("place")]
        bounded_anchors = anchors.join(lower_bounds, "key", "left")
    return top_hits


def mine_hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    *,
    positives: int = 5,
    negatives: int = 10,
    percents: tuple[int, int] = (30, 90),
    shard_rows: int = 65_536,
    block_anchors: int = 4_096,
) -> DataFrame:
    """Mine triplets of an anchor, a same-label positive, and an other-label negative scoring just below the positive.

    Both inputs need an integer ``key``, an integer-valued ``vector`` (see ``exact_scores.quantize``) and a ``label``;
    other columns are ignored. A row's score is its inner product with the anchor; the smaller key wins ties. For each
    of an anchor's top ``positives``, the result has up to ``negatives`` top rows whose score is within ``percents`` of
    the positive's score, inclusive. The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based),
    ``negative_id``, ``positive_score`` and ``negative_score``. A positive that scores below zero has no negatives.
    Results are exact at any magnitude; a score that overflows a long is reported as null.

    Rows with a null key, label or vector, or a null or non-finite component, are dropped. Shorter vectors are treated
    as zero-padded. An anchor never matches rows with its own key. Duplicate rows are ranked individually, while anchors
    are deduplicated by key, keeping the smallest vector and label. If either input is empty, the result is empty.
    """
    min_percent, max_percent = percents
    if (
        min(positives, negatives, shard_rows, block_anchors) < 1
        or min_percent > max_percent
    ):
        raise ValueError("all counts must be positive, and the percents must rise")
    valid_rows, valid_anchors = (
        select_valid_vectors(df, key, vector, column(label).alias("label")).filter(
            F.isnotnull("label")
        )
        for df in (rows, anchors)
    )

    def get_positive_bounds(_reference: None) -> tuple[float, float]:
        return -math.inf, math.inf

    def get_negative_bounds(positive_score: bytes) -> tuple[int, int]:
        return (
            -(-min_percent * read_exact(positive_score) // 100),
            max_percent * read_exact(positive_score) // 100,
        )

    def shard_for_row(row_number_col: str) -> Column:
        return F.expr(f"({row_number_col} - 1) DIV {shard_rows}")

    output_workspace = Workspace(rows.sparkSession)
    with scratch_scope(rows.sparkSession):
        numbered_rows = with_row_numbers(
            valid_rows, "number", keys=[], order=["label", "key"]
        )
        num_rows, dim = numbered_rows.agg(
            F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
        ).first()
        num_shards = math.ceil(num_rows / shard_rows)

        def build_index(shard: pa.Table) -> _Shard:
            shard = shard.sort_by("key")
            index_arrays = SortedLists.build(to_integer_matrix(shard["vector"], dim))
            return _Shard(
                shard["key"].to_numpy(), shard["number"].to_numpy(), *index_arrays
            )

        sharded_rows = numbered_rows.select(
            "key", "vector", "number", shard_for_row("number").alias("shard")
        )
        indexes = ShardIndexes(sharded_rows, build_index, Workspace(rows.sparkSession))
        range_aggs = F.min("number").alias("first_number"), F.max("number").alias(
            "last_number"
        )
        valid_anchors = first_per_key(valid_anchors, ["key"], ["vector", "label"])
        valid_anchors = materialize(
            lookup_join(
                valid_anchors,
                numbered_rows.groupBy("label").agg(*range_aggs),
                ["label"],
            ).drop("label"),
            "anchors",
        )

        pos_queries = valid_anchors.select(
            "*",
            shard_for_row("first_number").alias("first_shard"),
            (shard_for_row("last_number") - shard_for_row("first_number") + 1).alias(
                "shard_count"
            ),
            F.array(F.lit(None).cast("binary")).alias("references"),
        )
        pos_hits = _search_shards(
            _SearchSpec(positives, True, get_positive_bounds),
            indexes,
            pos_queries,
            num_shards,
            block_anchors,
        )

        scores_desc = F.sort_array(F.collect_list("exact"), asc=False).alias(
            "references"
        )
        neg_queries = valid_anchors.join(
            pos_hits.groupBy(F.col("anchor").alias("key")).agg(scores_desc), "key"
        )
        neg_queries = neg_queries.withColumns(
            {"first_shard": F.lit(0), "shard_count": F.lit(num_shards).cast("long")}
        )
        neg_hits = _search_shards(
            _SearchSpec(negatives, False, get_negative_bounds),
            indexes,
            neg_queries,
            num_shards,
            block_anchors,
        )
        return output_workspace.keep(
            _build_triplets(pos_hits, neg_hits), "hard-negatives"
        )


def _build_triplets(pos_hits: DataFrame, neg_hits: DataFrame) -> DataFrame:
    """Join negatives to their positives. An anchor's window ``i`` corresponds to its positive of rank ``i + 1``."""
    positives = pos_hits.select("anchor", F.col("place") - 1, "key", "score")
    positives = positives.toDF("anchor", "window", "positive_id", "positive_score")
    return neg_hits.join(positives, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        F.col("place").alias("rank"),
        F.col("key").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
