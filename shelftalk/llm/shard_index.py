"""Search indexes that are built once per shard, stored as a table, and queried in rounds.

An index is a named tuple of arrays. It is serialized in small chunks to keep the table's rows small.
"""

import math
from collections.abc import Callable
from io import BytesIO
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk.operators.joins import lookup_join
from shelftalk.operators.partitions import get_shuffle_partitions, get_task_slots
from shelftalk.workspace import Workspace

_PIECE_BYTES = 1 << 15
# Each round multiplies the number of shards searched by this factor, and returns about factor * k hits per query.
_ROUND_GROWTH_FACTOR = 8


def plan_search_rounds(num_shards: int) -> list[range]:
    """Split the probe positions 0 to ``num_shards - 1`` into rounds that start at size one and grow geometrically."""
    rounds = [range(1)]
    while (num_searched := rounds[-1].stop) < num_shards:
        rounds.append(
            range(num_searched, min(num_shards, num_searched * _ROUND_GROWTH_FACTOR))
        )
    return rounds


class ShardIndexes:
    """One index per ``shard`` of ``df``, built by ``build_index`` and stored as a table in the workspace."""

    def __init__(
        self,
        df: DataFrame,
        build_index: Callable[[pa.Table], NamedTuple],
        workspace: Workspace,
    ):
        def build_and_serialize(shard: pa.Table) -> pa.Table:
            np.savez(buffer := BytesIO(), **build_index(shard)._asdict())
            buffer.seek(0)
            chunks = list(iter(lambda: buffer.read(_PIECE_BYTES), b""))
            shard_ids = pa.repeat(shard["shard"][0], len(chunks))
            return pa.table(
                {"shard": shard_ids, "piece": np.arange(len(chunks)), "data": chunks}
            )

        serialized = df.groupBy("shard").applyInArrow(
            build_and_serialize, "shard long, piece long, data binary"
        )
        self._workspace = workspace
        self._pieces = workspace.keep(serialized, "indexes")

    def visit(
        self,
        queries: DataFrame,
        search: Callable[[dict, pa.Table], pa.Table],
        schema: str,
        block_rows: int,
    ) -> DataFrame:
        """Call ``search`` with the arrays of each index and the ``queries`` routed to its ``shard``.

        An index with no queries is not shuffled. One with many is replicated, so that each task gets about
        ``block_rows`` queries, or fewer if cores would otherwise be idle.
        """

        def search_block(index_chunks: pa.Table, block: pa.Table) -> pa.Table:
            buffer = BytesIO(
                b"".join(index_chunks.sort_by("piece")["data"].to_pylist())
            )
            return search(dict(np.load(buffer)), block)

        def group_by_block(df: DataFrame):
            # These partitions are small but compute-heavy, so adaptive query execution must not coalesce them.
            return (
                df.drop("blocks")
                .repartition(get_shuffle_partitions(df), "shard", "block")
                .groupBy("shard", "block")
            )

        query_counts = self._workspace.keep(queries.groupBy("shard").count(), "visits")
        num_blocks = F.col("blocks")
        queries_per_core = math.ceil(
            (query_counts.agg(F.sum("count")).first()[0] or 1)
            / get_task_slots(query_counts)
        )
        block_counts = query_counts.select(
            "shard",
            F.ceil(F.col("count") / min(block_rows, queries_per_core)).alias("blocks"),
        )
        salted_queries = lookup_join(queries, block_counts, ["shard"]).withColumn(
            "block", F.pmod(F.xxhash64("key"), num_blocks)
        )
        replicated_indexes = lookup_join(
            self._pieces, block_counts, ["shard"]
        ).withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        return (
            group_by_block(replicated_indexes)
            .cogroup(group_by_block(salted_queries))
            .applyInArrow(search_block, schema)
        )
