"""Detect evaluation benchmark contamination in a training corpus.

Every word n-gram of a benchmark item is a search pattern for :mod:`shelftalk.llm.wu_manber`. The pattern index is
shipped to the tasks and the corpus is never shuffled, so a large source or duplicate group cannot cause skew. A
benchmark too large to ship at once is split into size-bounded partitions, and the corpus is scanned once for each.
"""

import math
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shelftalk.llm.arrays import sizes_to_offsets, concat_ranges, to_utf8_bytes
from shelftalk.llm.frames import map_text_batches, column, columns_except, text_or_empty
from shelftalk.llm.wu_manber import PatternSet
from shelftalk.workspace import Workspace

_MATCHES_SCHEMA = (
    "struct<n_words long, starts array<long>, stops array<long>, items array<string>>"
)
_RESULT_COLUMNS = ("n_words", "n_hit", "spans", "items")
_SPACE, _BORDER = b" ", b"\n"
# Words consist of digits, letters and non-ASCII bytes. Only A-Z are lowercased.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(_SPACE) for byte in range(256)
).lower()
# Non-alphanumeric ASCII characters.
_WORD_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


class _Words:
    """A batch of normalized, tokenized texts concatenated into one byte string, ``data``.

    Word ``i`` lies between the spaces at ``gaps[i]`` and ``gaps[i + 1]``. ``firsts`` and ``counts`` hold each text's
    first word index and word count. Texts are separated by a sentinel token that cannot occur in normalized text.
    """

    def __init__(self, texts: pa.Array):
        normalized = (
            text.translate(_NORMALIZATION_TABLE) for text in to_utf8_bytes(texts)
        )
        joined = np.frombuffer(
            (_SPACE + _BORDER + _SPACE).join([b"", *normalized, b""]), np.uint8
        )
        in_word = joined != ord(_SPACE)
        collapsed = joined[np.concatenate([[True], in_word[1:] | in_word[:-1]])]
        self.data = collapsed.tobytes()
        self.gaps = np.flatnonzero(collapsed == ord(_SPACE))
        boundaries = np.flatnonzero(collapsed[self.gaps[:-1] + 1] == ord(_BORDER))
        self.firsts = boundaries[:-1] + 1
        self.counts = np.diff(boundaries) - 1


class _BenchmarkNgramIndex:
    """An inverted index from distinct word n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window: int):
        words = _Words(items["text"].combine_chunks())
        self._names = items["item"].combine_chunks()
        lengths = np.minimum(words.counts, window)
        ngram_counts = (words.counts - lengths + 1) * (lengths > 0)
        first_words = concat_ranges(words.firsts, ngram_counts)
        lengths = np.repeat(lengths, ngram_counts)
        # Patterns include the surrounding spaces, so they match only whole words.
        starts = words.gaps[first_words]
        stops = words.gaps[first_words + lengths] + 1
        digests = (
            xxh3_128_digest(words.data[start:stop])
            for start, stop in zip(starts, stops, strict=True)
        )
        _, unique_idx, pattern_ids = np.unique(
            np.fromiter(digests, "S16"), return_index=True, return_inverse=True
        )
        self._patterns = PatternSet(words.data, starts[unique_idx], stops[unique_idx])
        self._lengths = lengths[unique_idx].astype(np.int32)
        self._owners = np.repeat(
            np.arange(items.num_rows, dtype=np.int32), ngram_counts
        )[np.argsort(pattern_ids)]
        self._first_owners = sizes_to_offsets(np.bincount(pattern_ids))

    def findings(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's word count, the starts and stops of its matched spans, and the matching item keys."""
        words = _Words(texts)
        positions, pattern_ids = self._patterns.find(words.data)
        starts = np.searchsorted(words.gaps, positions)
        matched_texts, offsets = np.unique(
            np.searchsorted(words.firsts, starts, "right") - 1, return_index=True
        )
        matches = [(count, [], [], []) for count in words.counts.tolist()]
        for text_idx, text_starts, text_patterns in zip(
            matched_texts,
            np.split(starts, offsets[1:]),
            np.split(pattern_ids, offsets[1:]),
        ):
            spans = _runs(
                text_starts - words.firsts[text_idx], self._lengths[text_patterns]
            )
            matches[text_idx] = (
                matches[text_idx][0],
                *spans,
                self._items_with(np.unique(text_patterns)),
            )
        return [matches]

    def _items_with(self, pattern_ids: np.ndarray) -> list[str]:
        offsets = self._first_owners[pattern_ids]
        item_indices = np.unique(
            self._owners[
                concat_ranges(offsets, self._first_owners[pattern_ids + 1] - offsets)
            ]
        )
        return sorted(pc.unique(self._names.take(item_indices)).drop_null().to_pylist())


def _runs(starts: np.ndarray, lengths: np.ndarray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent intervals, sorted by start, and return the merged starts and stops."""
    max_stops = np.maximum.accumulate(starts + lengths)
    has_gap = starts[1:] > max_stops[:-1]
    return (
        starts[np.append(True, has_gap)].tolist(),
        max_stops[np.append(has_gap, True)].tolist(),
    )


def _merge_matches(left: Column, right: Column) -> Column:
    """Merge the matches of two benchmark partitions. A new span begins where a start exceeds the previous stop."""

    def merge_spans(combined: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return F.coalesce(
                F.get(combined["starts"], index + 1) > F.get(combined["stops"], index),
                F.lit(True),
            )

        return F.struct(
            right["n_words"].alias("n_words"),
            F.filter(combined["starts"], lambda _, i: has_gap_after(i - 1)).alias(
                "starts"
            ),
            F.filter(combined["stops"], lambda _, i: has_gap_after(i)).alias("stops"),
            F.array_distinct(combined["items"]).alias("items"),
        )

    arrays = (
        F.sort_array(F.concat(left[name], right[name])).alias(name)
        for name in ("starts", "stops", "items")
    )
    return F.transform(F.array(F.struct(*arrays)), merge_spans)[0]


def _parts(items_df: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield all items as Arrow tables of at most ``part_bytes`` each. An oversized item gets a table of its own."""
    item_bytes = F.octet_length("text") + F.zeroifnull(F.octet_length("item"))
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= part_bytes:
        yield items_df.toArrow()
        return
    num_partitions = math.ceil(1.1 * total_bytes / part_bytes)
    with Workspace(items_df.sparkSession) as workspace:
        # Use a new salt at each recursion level so that oversized partitions are eventually split.
        salted_bucket = F.pmod(
            F.xxhash64(F.lit(uuid4().hex), "item", "text"), F.lit(num_partitions)
        )
        partitioned_df = workspace.keep(
            items_df.distinct().withColumn("part", salted_bucket), "benchmark"
        )
        for partition_id, row_count in partitioned_df.groupBy("part").count().collect():
            partition_df = partitioned_df.filter(F.col("part") == partition_id).drop(
                "part"
            )
            yield from (
                _parts(partition_df, part_bytes)
                if row_count > 1
                else [partition_df.toArrow()]
            )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    item_key_col: str = "item_id",
    item_text_col: str = "text",
    *,
    window: int = 10,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with the spans that match ``window`` consecutive words of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter than ``window``
    must match in full. Adds or replaces the columns ``n_words``; ``n_hit``, the matched word count; ``spans``, the
    matched word ranges from ``start`` (zero-based) to ``stop`` (exclusive); and ``items``, the sorted keys of the
    matching items as strings.

    Null or empty texts have no words, and null or empty items match nothing. Texts and items are never truncated.
    Each input row, including duplicates, produces one output row. Items that share a key count as one, and an item
    with a null key matches words but is not listed. An empty benchmark matches nothing. At most ``part_bytes`` of the
    benchmark are sent to the tasks at a time.
    """
    if min(window, part_bytes) < 1:
        raise ValueError("the window and the size of parts must be positive")
    items_df = benchmark_df.select(
        column(item_key_col).cast("string").alias("item"),
        text_or_empty(item_text_col).alias("text"),
    )
    matches_col, new_matches_col = (f"found_{uuid4().hex}" for _ in range(2))
    indexes = (
        _BenchmarkNgramIndex(partition, window)
        for partition in _parts(items_df, part_bytes)
    )
    matches_df = map_text_batches(
        docs_df, text_col, f"{matches_col} {_MATCHES_SCHEMA}", next(indexes).findings
    )
    workspace = None
    for index in indexes:
        previous_workspace = workspace
        workspace = Workspace(docs_df.sparkSession)
        matches_df = map_text_batches(
            workspace.keep(matches_df, "searched"),
            text_col,
            f"{new_matches_col} {_MATCHES_SCHEMA}",
            index.findings,
        )
        matches_df = matches_df.withColumn(
            matches_col, _merge_matches(F.col(matches_col), F.col(new_matches_col))
        ).drop(new_matches_col)
        if previous_workspace:
            previous_workspace.remove()

    def make_span(start: Column, stop: Column) -> Column:
        return F.struct(start.alias("start"), stop.alias("stop"))

    spans = F.zip_with(f"{matches_col}.starts", f"{matches_col}.stops", make_span)
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    result_cols = (
        f"{matches_col}.n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        f"{matches_col}.items",
    )
    return matches_df.select(
        *columns_except(matches_df, matches_col, *_RESULT_COLUMNS), *result_cols
    )


def drop_contaminated(matches_df: DataFrame, max_fraction: float = 0.0) -> DataFrame:
    """Filter :func:`find_contamination` output to documents with at most ``max_fraction`` of their words matched."""
    return matches_df.filter(F.col("n_hit") <= max_fraction * F.col("n_words")).drop(
        *_RESULT_COLUMNS
    )


def split_contaminated(
    matches_df: DataFrame,
    text_col: str = "text",
    *,
    margin: int = 0,
    least_words: int = 1,
) -> DataFrame:
    """Split :func:`find_contamination` output into clean segments, so one match does not discard a whole document.

    Matched spans are removed along with ``margin`` words on each side, where answers tend to appear. Each remaining
    segment of at least ``least_words`` words becomes a row with the document's other columns and a zero-based
    ``piece_no``, which replaces any column of that name. Segments are not concatenated, since that could create a new
    match. Words keep their case and trailing separators. A text with no match, even if null, empty or short, is
    returned unchanged as piece 0; a text with no remaining segment is dropped. Long texts and duplicate rows get no
    special handling, and no shuffle is needed.
    """
    if margin < 0 or least_words < 1:
        raise ValueError(
            "the margin must not be negative, and a piece needs at least one word"
        )
    starts = F.array_prepend(
        F.transform("spans.stop", lambda stop: stop + margin), F.lit(0).cast("long")
    )
    stops = F.array_append(
        F.transform("spans.start", lambda start: start - margin), F.col("n_words")
    )
    gaps = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(
            start.alias("start"), (stop - start).alias("size")
        ),
    )
    valid_gaps = F.filter(gaps, lambda gap: gap["size"] >= least_words)

    def extract_segments(words: Column) -> Column:
        return F.transform(
            valid_gaps,
            lambda gap: F.array_join(F.slice(words, gap["start"] + 1, gap["size"]), ""),
        )

    words = F.regexp_extract_all(
        column(text_col),
        F.lit(f"[^{_WORD_SEPARATOR_CHARS}]+[{_WORD_SEPARATOR_CHARS}]*"),
        0,
    )
    # Bind the words to a lambda argument so the text is tokenized once rather than once per segment.
    segments = F.when(F.col("n_hit") == 0, F.array(column(text_col))).otherwise(
        F.transform(F.array(words), extract_segments)[0]
    )
    passthrough_cols = columns_except(
        matches_df, text_col.lower(), "piece_no", *_RESULT_COLUMNS
    )
    return matches_df.select(
        *passthrough_cols, F.posexplode(segments).alias("piece_no", text_col)
    )


def count_documents_per_item(
    matches_df: DataFrame, benchmark_df: DataFrame, item_key_col: str = "item_id"
) -> DataFrame:
    """Return each benchmark ``item`` key as a string, with the number of ``documents`` it matches.

    ``matches_df`` is the output of :func:`find_contamination`. Items with a count of zero can still be used to evaluate
    a model trained on the unfiltered corpus. Items that share a key count as one, and null keys are excluded. Duplicate
    documents are all counted. Counts are partially aggregated before the shuffle, so a frequent item causes no skew.
    """
    items_df = benchmark_df.select(
        column(item_key_col).cast("string").alias("item"), F.lit(0).alias("documents")
    ).dropna()
    occurrences_df = matches_df.select(
        F.explode("items").alias("item"), F.lit(1).alias("documents")
    )
    return (
        items_df.unionByName(occurrences_df)
        .groupBy("item")
        .agg(F.sum("documents").alias("documents"))
    )
