"""Compaction of small commits, so that a store that is appended to every minute stays fast to open.

Commits are compacted in aligned spans: 1 to 16, 17 to 32 and so on, then 1 to 256. Readers use the widest copies that
fit within the requested commits, so a million small commits are read from under a hundred folders. A copy holds exactly
the rows of the original commits, which are retained, so compaction never conflicts with writers or changes results.
"""

from collections.abc import Iterator, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelftalk.sources.commit_log import CommitLog


class MergedCopies:
    """Compacted copies of commits, stored under one folder with its own commit log."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._log = CommitLog(spark, folder)

    def cover(self, table: str, commits: list[dict]) -> tuple[list[str], list[dict]]:
        """Return a table's non-overlapping compacted folders for ``commits``, and the commits they do not cover."""
        if len(commits) < 2:
            return [], commits
        folders = []
        uncovered = {commit["number"] for commit in commits}
        for merge in sorted(
            self._log.entries(), key=lambda merge: merge["start"] - merge["stop"]
        ):
            span = range(merge["start"], merge["stop"])
            if table in merge["tables"] and all(number in uncovered for number in span):
                folders.append(f"{self._folder}/{merge['folder']}/{table}")
                uncovered.difference_update(span)
        return folders, [commit for commit in commits if commit["number"] in uncovered]

    def open_spans(self, num_commits: int, fan_in: int) -> Iterator[range]:
        """Yield the complete spans of commit numbers that have not been processed yet, narrowest first."""
        if fan_in < 2:
            raise ValueError(f"a merge needs at least two commits; got {fan_in}")
        processed, width = {
            range(merge["start"], merge["stop"]) for merge in self._log.entries()
        }, fan_in
        while width <= num_commits:
            spans = (
                range(last - width + 1, last + 1)
                for last in range(width, num_commits + 1, width)
            )
            yield from (span for span in spans if span not in processed)
            width *= fan_in

    def add(self, span: range, tables: Mapping[str, DataFrame]) -> None:
        """Write all rows that a span of commits added to ``tables``, and commit the compacted copies atomically."""
        folder = uuid4().hex
        for table, df in tables.items():
            df.hint("rebalance").write.parquet(f"{self._folder}/{folder}/{table}")
        entry = {
            "start": span.start,
            "stop": span.stop,
            "folder": folder,
            "tables": list(tables),
        }
        self._log.append(entry, 0, lambda _concurrent_commits: False)
