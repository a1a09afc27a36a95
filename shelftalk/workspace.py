"""Materialize intermediate tables in the cluster's shared storage.

A result used by several steps is written as Parquet and read back. This truncates its lineage, survives
executor loss, enables column pruning in each step, and gives the planner accurate
size statistics for deciding whether to broadcast the result.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelftalk.files import TemporaryDirectory
from shelftalk.settings import temporarily

# Writer options for text-heavy tables. At its fastest level, zstd output is about a third smaller than snappy's.
COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelftalk-"))
    return context.getCheckpointDir()


def generate_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint root, for use when the caller gives no output path."""
    return f"{get_checkpoint_root(spark)}/shelftalk-{name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all intermediate tables created inside the block. Consume any results before then."""
    temp_dir = TemporaryDirectory(
        spark, _scratch_scope.get() or get_checkpoint_root(spark)
    )
    token = _scratch_scope.set(temp_dir.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        temp_dir.remove()


class Workspace:
    """A private scratch directory, deleted when its ``with`` block exits, or else when its scope or application ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = TemporaryDirectory(
            spark, _scratch_scope.get() or get_checkpoint_root(spark)
        )

    def path(self, name: str) -> str:
        """Return a unique path inside the workspace."""
        return f"{self._folder.path}/{name}-{uuid4().hex[:8]}"

    def keep(self, rows: DataFrame, name: str) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads it back."""
        path = self.path(name)
        # Have Spark delete the shuffle files when the query ends instead of at a later garbage collection.
        with temporarily(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
            rows.write.options(**COMPRESSION_OPTIONS).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def remove(self) -> None:
        """Delete the workspace and all its tables."""
        self._folder.remove()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as a table that lasts until the current scratch scope, or else the application, ends."""
    return Workspace(rows.sparkSession).keep(rows, name)
