"""Long-running response tracking that keeps state only for active crawl runs."""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelftalk.operators.partitions import union_all
from shelftalk.schemas import PAGE_KEY
from shelftalk.sources.keyed_table import KeyedTable
from shelftalk.streaming.fetches import RESPONSES_SCHEMA, select_response_candidates
from shelftalk.streaming.job import StreamJob

# Pass timestamps to Python as epoch microseconds to avoid time zone conversion.
_UPDATES_SCHEMA = RESPONSES_SCHEMA.replace("fetched_at timestamp", "fetched_at bigint")
# The lowest capture ID per page and the last arrival time per run.
_STATE_SCHEMA = "run_ids array<bigint>, urls array<string>, ids array<bigint>, open_runs array<bigint>, seen_at array<bigint>"


def union_run_completions(captures: DataFrame, runs: DataFrame) -> DataFrame:
    """Union fetch attempts with run completion events, streaming or static; ``closes`` is true for the latter."""
    return union_all(
        [
            captures.withColumn("closes", F.lit(False)),
            runs.select("run_id", F.lit(True).alias("closes")),
        ]
    )


class EvictingResponseTracker(StreamJob):
    """Maintains one response per run and URL from :func:`union_run_completions`, evicting the state of finished runs.

    State holds the lowest ``capture_id`` so far for each URL of an active run, so retries and duplicates never reach
    the table. It is evicted when the run completes, or times out when the run has received no data for ``idle``. The
    table also keeps the lowest ``capture_id``, so an attempt that arrives after eviction is still handled correctly.

    Each state row costs a Python call, so runs share rows: they are bucketed by ID into ``run_groups``, and each group
    is sharded by URL into ``pieces``. Calls per batch are bounded by the shard count, regardless of the number of runs.
    A prime number of groups also spreads IDs with a fixed stride evenly. A shard that exceeds ``most_urls`` is reset,
    which only causes more attempts to be sent to the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        idle: str = "1 day",
        pieces: int = 8,
        most_urls: int = 50_000,
        run_groups: int = 127,
    ):
        super().__init__(spark, folder)
        self._idle = idle
        self._pieces = pieces
        self._most_urls = most_urls
        self._run_groups = run_groups
        self._responses = KeyedTable(
            spark,
            f"{folder}/responses",
            RESPONSES_SCHEMA,
            PAGE_KEY,
            buckets=None,
            lowest="capture_id",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        max_urls = self._most_urls
        columns = [field.split()[0] for field in _UPDATES_SCHEMA.split(", ")]

        def update_state(
            _key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            run_ids, urls, capture_ids, open_runs, seen_times = (
                state.get if state.exists else [()] * 5
            )
            min_ids, seen_at, completed_runs = (
                dict(zip(zip(run_ids, urls), capture_ids)),
                dict(zip(open_runs, seen_times)),
                set(),
            )
            for pdf in () if state.hasTimedOut else pdfs:
                completed_runs.update(pdf["run_id"][pdf["closes"]].tolist())
                candidates = (
                    pdf[~pdf["closes"]]
                    .sort_values("capture_id")
                    .drop_duplicates(PAGE_KEY)
                )
                batch_run_ids = candidates["run_id"].tolist()
                candidate_ids = dict(
                    zip(
                        zip(batch_run_ids, candidates["url"]),
                        candidates["capture_id"].tolist(),
                    )
                )
                new_ids = {
                    page: capture_id
                    for page, capture_id in candidate_ids.items()
                    if capture_id < min_ids.get(page, math.inf)
                }
                min_ids = min_ids | new_ids if len(min_ids) <= max_urls else new_ids
                seen_at |= dict.fromkeys(
                    batch_run_ids, state.getCurrentProcessingTimeMs()
                )
                yield candidates.loc[
                    [page in new_ids for page in candidate_ids], columns
                ]
            watermark_ms = state.getCurrentWatermarkMs()
            active_runs = {
                run_id for run_id, seen_ms in seen_at.items() if seen_ms >= watermark_ms
            } - completed_runs
            if retained := [
                (*page, capture_id)
                for page, capture_id in min_ids.items()
                if page[0] in active_runs
            ]:
                run_ids, urls, capture_ids = map(list, zip(*retained))
                seen_at = {run_id: seen_at[run_id] for run_id in set(run_ids)}
                state.update(
                    (run_ids, urls, capture_ids, list(seen_at), list(seen_at.values()))
                )
                state.setTimeoutTimestamp(min(seen_at.values()))
            else:
                state.remove()

        is_completion = F.col("closes")
        url_shard = F.pmod(F.hash("url"), F.lit(self._pieces))
        target_shards = F.when(
            is_completion, F.sequence(F.lit(0), F.lit(self._pieces - 1))
        ).otherwise(F.array(url_shard))
        # The watermark is on arrival time, so it triggers state timeouts but never drops an attempt as late.
        updates = (
            select_response_candidates(stream, or_else=is_completion)
            .withColumns(
                {
                    "fetched_at": F.unix_micros("fetched_at"),
                    "arrived_at": F.current_timestamp(),
                }
            )
            .select(
                *columns,
                "closes",
                "arrived_at",
                F.explode(target_shards).alias("piece"),
            )
            .fillna(0)
            .withColumn("run_group", F.pmod("run_id", F.lit(self._run_groups)))
            .withWatermark("arrived_at", self._idle)
            .groupBy("run_group", "piece")
            .applyInPandasWithState(
                update_state,
                _UPDATES_SCHEMA,
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return self._responses.stream_writer(
            updates.withColumn("fetched_at", F.timestamp_micros("fetched_at"))
        )

    def result(self) -> DataFrame:
        return self._responses.read()
