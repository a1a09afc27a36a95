"""Merge-on-read upserts on plain Parquet.

Rows are hashed into buckets. An upsert writes only the changed rows to a new versioned directory, and readers merge
these deltas with each bucket's latest snapshot. A directory becomes visible once Spark writes its ``_SUCCESS`` marker
and is never rewritten, so interrupted or retried upserts are safe::

    <root>/<version>-whole/bucket_of_<n>=<b>/      a full snapshot of the table
    <root>/<version>-snapshot/bucket_of_<n>=<b>/   a snapshot of selected buckets
    <root>/<version>-changes/bucket_of_<n>=<b>/    the delta written by one upsert
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from statistics import median_low

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shelftalk import files
from shelftalk.functions.pruning import MAX_PUSHDOWN_VALUES, isin_with_pushdown
from shelftalk.operators.bitmaps import split_by_bloom_filter
from shelftalk.operators.groups import first_per_key
from shelftalk.operators.joins import lookup_join
from shelftalk.workspace import COMPRESSION_OPTIONS

_WHOLE = "whole"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_HASH, _HASH_BITS = "bucket_hash", 40
_MAX_BUCKETS = 1 << 14
_ROWS_PER_PAGE = 1024


def _is_change_layer(layer: str) -> bool:
    return layer.rpartition("/")[0].endswith(_CHANGES)


def _hash_to_bucket(key_hash: Column, buckets: int) -> Column:
    """Map a hash to its bucket. Buckets are hash ranges, so file statistics can rule out keys from other buckets."""
    return F.shiftright(key_hash * buckets, _HASH_BITS)


class KeyedTable:
    """A single-writer table in which an upsert replaces all existing rows that match its non-null keys.

    If ``lowest`` is set, each key instead keeps the one row with the minimum value in that column, regardless of write
    order.

    Rows are hashed by ``bucket_keys`` (default: all keys) into ``buckets`` that can be read independently. If
    ``buckets`` is None, the bucket count grows with the table to keep each bucket under ``bucket_bytes``. Files are
    sorted by key hash, so lookups also skip most Parquet pages within a bucket. A bucket is compacted into a new
    snapshot after ``max_changes`` upserts have touched it, which bounds read amplification. Files written by this
    instance are deleted once two later snapshots supersede them; files from earlier writers are never touched.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_changes: int = 16,
        *,
        buckets: int | None = 1,
        bucket_keys: Sequence[str] | None = None,
        bucket_bytes: int = 16 << 20,
        lowest: str | None = None,
    ):
        self._spark = spark
        self._root = root
        self._schema = f"{schema if isinstance(schema, str) else schema.toNullable().toDDL()}, {_HASH} bigint"
        self._keys, self._lowest = list(keys), lowest
        self._max_changes = max_changes
        self._buckets = buckets
        self._bucket_keys = list(bucket_keys or keys)
        self._bucket_bytes = bucket_bytes
        self._own_layers: dict[str, set[str]] = {}

    def read(self) -> DataFrame:
        """Read the current rows. The result is valid until two more snapshots are written. Empty before the first write."""
        return self._merge(self._current()[1].values())

    def read_matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the rows whose bucket keys appear in ``lookup_keys``, scanning only the matching buckets."""
        buckets, layers_by_bucket = self._current()
        hashes = [
            row[0]
            for row in lookup_keys.select(self._hash())
            .distinct()
            .take(MAX_PUSHDOWN_VALUES + 1)
        ]
        if len(hashes) <= MAX_PUSHDOWN_VALUES:
            matching_buckets = {key_hash * buckets >> _HASH_BITS for key_hash in hashes}
            condition = isin_with_pushdown(_HASH, hashes)
        else:
            matching_buckets = {
                row[0]
                for row in lookup_keys.select(_hash_to_bucket(self._hash(), buckets))
                .distinct()
                .collect()
            }
            condition = None
        df = self._merge(
            (
                layers
                for bucket, layers in layers_by_bucket.items()
                if bucket in matching_buckets
            ),
            condition,
        )
        return lookup_join(
            df,
            lookup_keys.select(self._bucket_keys).distinct(),
            self._bucket_keys,
            "left_semi",
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        written_df = self._write(df, _WHOLE, self._current()[0])
        self._retire()
        return written_df

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by key and return the written rows."""
        written_df = self._write(df, _CHANGES, self._current()[0])
        buckets, layers_by_bucket = self._current()
        if (
            target_buckets := self._fitting_buckets(buckets, layers_by_bucket)
        ) > buckets:
            self._write(self._merge(layers_by_bucket.values()), _WHOLE, target_buckets)
            self._retire()
        elif to_compact := [
            layers
            for layers in layers_by_bucket.values()
            if sum(map(_is_change_layer, layers)) >= self._max_changes
        ]:
            self._write(self._merge(to_compact), _SNAPSHOT, buckets)
            self._retire()
        return written_df

    def stream_writer(self, aggregated_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts the rows of a streaming aggregation updated by each micro-batch."""
        return aggregated_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _batch_id: self.upsert(batch_df)
        )

    def _hash(self) -> Column:
        full_hash = F.xxhash64(
            *(F.col(key).cast("string") for key in self._bucket_keys)
        )
        return F.shiftrightunsigned(full_hash, 64 - _HASH_BITS)

    def _fitting_buckets(
        self, buckets: int, layers_by_bucket: dict[int, list[str]]
    ) -> int:
        """Return the target bucket count. Once buckets exceed the size limit, it grows to leave them at most half full.

        Bucket size is estimated from the median of three buckets, so a single hot key does not skew it.
        """
        if self._buckets or not layers_by_bucket:
            return buckets
        sample_sizes = [
            sum(files.size(self._spark, layer) for layer in layers)
            for layers in list(layers_by_bucket.values())[:3]
        ]
        load_factor = (
            median_low(sample_sizes)
            * len(layers_by_bucket)
            / buckets
            / self._bucket_bytes
        )
        return (
            min(buckets << math.ceil(math.log2(2 * load_factor)), _MAX_BUCKETS)
            if load_factor > 1
            else buckets
        )

    def _current(self) -> tuple[int, dict[int, list[str]]]:
        """Return the bucket count and the current layer directories of each non-empty bucket."""
        buckets, history = self._history()
        return buckets, {
            bucket: generations[-1]
            for bucket, generations in history.items()
            if generations[-1]
        }

    def _history(self) -> tuple[int, dict[int, list[list[str]]]]:
        """Return the bucket count and each bucket's committed layers by generation (a snapshot and its later deltas)."""
        layers_by_dir = defaultdict(list)
        for layer in files.glob(self._spark, f"{self._root}/[0-9]*/bucket_of_*"):
            layers_by_dir[layer.rpartition("/")[0]].append(layer)
        buckets = self._buckets or 1
        history = defaultdict(lambda: [[]])
        for success_marker in files.glob(self._spark, f"{self._root}/[0-9]*/_SUCCESS"):
            version_dir = success_marker.removesuffix("/_SUCCESS")
            if version_dir.endswith(_WHOLE):
                for generations in history.values():
                    generations.append([])
            for layer in layers_by_dir[version_dir]:
                buckets, bucket = map(int, layer.rpartition("bucket_of_")[2].split("="))
                if self._buckets not in (None, buckets):
                    raise ValueError(
                        f"{self._root} was not written with {self._buckets} buckets"
                    )
                if version_dir.endswith(_SNAPSHOT):
                    history[bucket].append([])
                history[bucket][-1].append(layer)
        return buckets, history

    def _merge(
        self, generations: Iterable[list[str]], condition: Column | None = None
    ) -> DataFrame:
        layers = [layer for generation in generations for layer in generation]
        change_layers = list(filter(_is_change_layer, layers))
        snapshot_layers = [layer for layer in layers if not _is_change_layer(layer)]
        if not change_layers:
            return self._scan(snapshot_layers, condition)
        if self._lowest:
            return first_per_key(
                self._scan(layers, condition), self._keys, [self._lowest]
            )
        if not snapshot_layers:
            return self._latest(change_layers, condition)
        snapshot_df = self._scan(snapshot_layers, condition)
        changes_df = self._scan(change_layers, condition)
        merged_df = self._latest(change_layers, condition)
        # Unfiltered snapshots are large and mostly unchanged, so use a Bloom filter to join only rows that may have changed.
        if condition is None:
            snapshot_df, unchanged_df = split_by_bloom_filter(
                snapshot_df, changes_df, self._keys
            )
            merged_df = merged_df.unionByName(unchanged_df)
        return merged_df.unionByName(
            snapshot_df.join(changes_df, self._keys, "left_anti")
        )

    def _latest(self, change_layers: list[str], condition: Column | None) -> DataFrame:
        df = self._scan(change_layers, condition)
        if len({layer.rpartition("/")[0] for layer in change_layers}) == 1:
            return df
        version = F.regexp_extract(
            "_metadata.file_path", rf"([0-9]+)-{_CHANGES}/[^/]+/[^/]+\z", 1
        ).cast("long")
        version_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("table_version"))
        )
        ranked_df = df.withColumn("table_version", version).withColumn(
            "version_age", version_rank
        )
        return ranked_df.filter(F.col("version_age") == 1).drop(
            "table_version", "version_age"
        )

    def _scan(
        self, layers: Iterable[str], condition: Column | None = None
    ) -> DataFrame:
        df = self._spark.read.schema(self._schema).parquet(*layers)
        return (df if condition is None else df.filter(condition)).drop(_HASH)

    def _write(self, df: DataFrame, kind: str, buckets: int) -> DataFrame:
        dir_names = [
            path.rpartition("/")[2]
            for path in files.glob(self._spark, f"{self._root}/[0-9]*-*")
        ]
        version = 1 + max(
            (int(name.partition("-")[0]) for name in dir_names), default=0
        )
        version_dir = f"{self._root}/{version:010d}-{kind}"
        bucket_col = f"bucket_of_{buckets}"
        df = df.withColumn(_HASH, self._hash()).withColumn(
            bucket_col, _hash_to_bucket(F.col(_HASH), buckets)
        )
        sorted_df = (
            df.hint("rebalance", bucket_col) if buckets > 1 else df
        ).sortWithinPartitions(bucket_col, _HASH)
        writer = sorted_df.write.options(**COMPRESSION_OPTIONS).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).partitionBy(
            bucket_col
        ).parquet(version_dir)
        self._own_layers[version_dir] = set(
            files.glob(self._spark, f"{version_dir}/bucket_of_*")
        )
        return self._scan(self._own_layers[version_dir])

    def _retire(self) -> None:
        histories = self._history()[1].values()
        retained_layers = {
            layer
            for history in histories
            for generation in history[-2:]
            for layer in generation
        }
        for version_dir, layers in list(self._own_layers.items()):
            for layer in layers - retained_layers:
                files.remove(self._spark, layer)
            layers &= retained_layers
            # Keep a full snapshot's directory even when empty, because it supersedes all earlier versions.
            if not layers and not version_dir.endswith(_WHOLE):
                files.remove(self._spark, version_dir)
                del self._own_layers[version_dir]
