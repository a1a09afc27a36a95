"""Base class for streaming jobs: resuming from a checkpoint and replaying a static DataFrame."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelftalk import files
from shelftalk.workspace import Workspace

REPLAY_BATCHES = 3
_STATE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@contextmanager
def _size_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one state store partition per core for a new query, unless the session sets a shuffle partition count.

    AQE cannot repartition state, and Spark's default of 200 suits neither a laptop nor a large cluster.
    """
    is_unset = spark.conf.get(_STATE_PARTITIONS_CONF, None) is None
    if is_unset:
        spark.conf.set(_STATE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_STATE_PARTITIONS_CONF)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output tables under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink. Batch writes must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, process the available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.writer(stream)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
        )
        with _size_state_partitions(self.spark):
            return writer.start()

    def replay(self, df: DataFrame, batch_number: Column | None = None) -> DataFrame:
        """Stream a static DataFrame through the job via a landing directory, and return the result.

        Rows are delivered unchanged in ``batch_number`` order; by default they are assigned to batches
        round-robin. The query stops after each batch and restarts for the next, as a scheduled job would.
        The input is written to disk once, so pass only the columns that the job reads.
        """
        batch_number = (
            F.monotonically_increasing_id() % REPLAY_BATCHES
            if batch_number is None
            else batch_number
        )
        with Workspace(self.spark) as workspace:
            staging_dir = workspace.path("waiting")
            landing_dir = workspace.path("landing")
            df.withColumn(
                "batch", F.format_string("%06d", batch_number)
            ).write.partitionBy("batch").parquet(staging_dir)
            files.make_directory(self.spark, landing_dir)
            stream = (
                self.spark.readStream.schema(df.schema)
                .option("recursiveFileLookup", True)
                .parquet(landing_dir)
            )
            for index, batch_dir in enumerate(
                files.glob(self.spark, f"{staging_dir}/batch=*")
            ):
                files.rename(self.spark, batch_dir, f"{landing_dir}/{index}")
                self.start(stream).awaitTermination()
        return self.result()
