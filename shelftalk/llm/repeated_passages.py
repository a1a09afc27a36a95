"""Deduplicate passages across documents by compacting a De Bruijn graph of word windows.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so a text is a walk and a shared
passage is a path that several walks follow. These paths are found exactly, in four steps:

1. Equal windows have the same minimizer, the minimum hash of their short word n-grams. Only spans whose minimizer
   occurs in multiple documents can contain a duplicate, so most of a corpus costs one row per twenty words and is
   filtered out here. Exact duplicates of an earlier document also skip the later steps: all their spans are removed.
2. The windows of the candidate spans are aggregated into edges, and edges found in only one document are dropped.
3. A self-join merges each edge with a successor that always follows it and follows no other edge. The unmerged ends
   are the endpoints of the nonbranching paths, and only those are joined back to the documents.
4. Each occurrence of a path is read from the source text by position and hashed. It is removed only if an earlier
   document has the same digest, so a window hash collision cannot cause a false removal.

Duplicates are matched only through aggregations and many-to-one joins, however many documents share a passage.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from shelftalk.llm.arrays import byte_lengths, slice_by_size, to_utf8_bytes
from shelftalk.llm.frames import TEXT_BATCH_BYTES, column, columns_except, text_or_empty
from shelftalk.llm.word_windows import (
    remove_windows,
    find_edge_occurrences,
    find_minimizer_spans,
)
from shelftalk.operators.joins import lookup_join
from shelftalk.workspace import Workspace, materialize

# Keys may not be unique, so a document is identified by its key and a hash of its text.
_DOCUMENT_KEYS = ["key", "variant"]
_CUT_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", *, window: int = 50
) -> DataFrame:
    """Remove from each text every run of ``window`` words that also occurs in a document with a smaller key.

    Words are split on ASCII whitespace and compared without normalization, always against the original input. Retained
    words keep their trailing whitespace, and a text with nothing to remove, including a null, empty or short one, is
    unchanged. Adds ``n_words`` (counted before removal), ``n_removed``, and the ``removed`` spans of word positions,
    replacing any existing columns with those names.

    Duplicates within a text, or between rows with equal keys, are retained. A null key is neither smaller nor larger
    than any other key. Returns one row per input row, including duplicate rows.
    """
    if window < 2:
        raise ValueError(f"a window needs at least two words; got {window}")
    result_schema = StructType.fromDDL(_CUT_RESULT_SCHEMA)
    arrow_type = to_arrow_type(result_schema)
    added_cols = result_schema.names[1:]

    @F.arrow_udf(result_schema)
    def remove_windows_udf(
        texts: pa.Array, firsts: pa.Array, lasts: pa.Array
    ) -> pa.Array:
        results = []
        for chunk in slice_by_size(byte_lengths(texts), TEXT_BATCH_BYTES):
            rows = zip(
                to_utf8_bytes(texts[chunk]),
                _lists_to_numpy(firsts[chunk]),
                _lists_to_numpy(lasts[chunk]),
                strict=True,
            )
            results.append(
                pa.array([remove_windows(*row, window) for row in rows], arrow_type)
            )
        return pa.chunked_array(results, arrow_type).combine_chunks()

    keyed = docs.select(
        column(key).alias("key"),
        F.xxhash64(text_or_empty(text)).alias("variant"),
        column(text).cast("string").alias("text"),
        F.struct(*columns_except(docs, text.lower(), *added_cols)).alias("others"),
    )
    repeats = _find_repeated_windows(
        keyed.drop("others").dropna(subset=["key", "text"]), window
    )
    empty_array = F.array().cast("array<int>")
    result_col = remove_windows_udf(
        text_or_empty("text"),
        F.coalesce("firsts", empty_array),
        F.coalesce("lasts", empty_array),
    )
    return (
        lookup_join(keyed, repeats, _DOCUMENT_KEYS, "left")
        .withColumn("outcome", F.explode(F.array(result_col)))
        .select(
            "others.*",
            F.coalesce("outcome.text", "text").alias(text),
            *(f"outcome.{name}" for name in added_cols),
        )
        .select(*columns_except(docs, *added_cols), *added_cols)
    )


def _find_repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's window ranges that occur in an earlier document, as sorted ``firsts`` and ``lasts``."""

    def extract_minimizer_spans(batch: pa.RecordBatch) -> tuple:
        return find_minimizer_spans(to_utf8_bytes(batch["text"]), window)

    def extract_edge_occurrences(batch: pa.RecordBatch) -> tuple:
        return find_edge_occurrences(
            to_utf8_bytes(batch["text"]),
            _lists_to_numpy(batch["firsts"]),
            _lists_to_numpy(batch["lasts"]),
            window,
        )

    with Workspace(texts.sparkSession) as workspace:
        minimizer_spans = workspace.keep(
            _flat_map_documents(
                texts, "minimizer long, first int, last int", extract_minimizer_spans
            ),
            "stretches",
        )
        shared_minimizers = (
            minimizer_spans.groupBy("minimizer")
            .agg(_in_multiple_documents())
            .where("shared")
        )
        candidates = _collect_ranges_by_document(
            lookup_join(minimizer_spans, shared_minimizers, ["minimizer"], "left_semi")
        )
        candidates = workspace.keep(
            candidates.join(_flag_exact_duplicates(texts, workspace), _DOCUMENT_KEYS),
            "candidates",
        )
        candidate_texts = workspace.keep(
            lookup_join(texts, candidates.where(~F.col("is_copy")), _DOCUMENT_KEYS),
            "suspects",
        )

        edge_occurrences = _flat_map_documents(
            candidate_texts,
            "edge long, successor long, position int",
            extract_edge_occurrences,
        )
        endpoints = workspace.keep(
            _find_path_endpoints(
                workspace.keep(_find_repeated_edges(edge_occurrences), "edges")
            ),
            "path-ends",
        )
        bounds = [
            F.when(F.col(f"is_{end}"), F.col("position")).alias(end)
            for end in ("first", "last")
        ]
        paths = _collect_ranges_by_document(
            lookup_join(edge_occurrences, endpoints, ["edge"]).select(
                *_DOCUMENT_KEYS, *bounds
            )
        )

        texts_with_paths = lookup_join(
            candidate_texts.select(*_DOCUMENT_KEYS, "text"),
            workspace.keep(paths, "paths"),
            _DOCUMENT_KEYS,
        )
        spans = _flat_map_documents(
            texts_with_paths,
            "digest binary, first int, last int",
            lambda batch: _hash_path_occurrences(batch, window),
        )
        repeats = _collect_ranges_by_document(
            _filter_later_occurrences(workspace.keep(spans, "spans"))
        )
        return materialize(
            repeats.unionByName(candidates.where("is_copy").drop("is_copy")), "repeats"
        )


def _flag_exact_duplicates(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Flag exact duplicates of an earlier document as ``is_copy``. They add nothing to the graph."""
    digests = workspace.keep(
        texts.select(*_DOCUMENT_KEYS, F.unhex(F.sha2("text", 256)).alias("digest")),
        "digests",
    )
    return (
        _with_source_key(digests)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.bool_and(F.col("key") > F.col("source")).alias("is_copy"))
    )


def _in_multiple_documents() -> Column:
    return (F.min("key") != F.max("key")).alias("shared")


def _find_repeated_edges(edge_occurrences: DataFrame) -> DataFrame:
    """Return the edges found in multiple documents, with their counts and whether they have multiple successors."""
    return (
        edge_occurrences.groupBy("edge")
        .agg(
            F.count("*").alias("uses"),
            F.min("successor").alias("successor"),
            (F.min("successor") != F.max("successor")).alias("branches"),
            _in_multiple_documents(),
        )
        .where("shared")
        .drop("shared")
    )


def _find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Return the edges that start or end a maximal nonbranching path.

    Two edges are merged if the first is always followed by the second and both have the same count, which means that
    no walk enters between them either. A walk therefore traverses a path entirely or not at all.
    """
    predecessors = edges.select(
        F.col("edge").alias("before"),
        F.col("successor").alias("edge"),
        "uses",
        "branches",
    )
    successors = edges.select(
        "edge", "uses", F.lit(False).alias("branches"), F.col("edge").alias("after")
    )
    edge_pairs = predecessors.join(successors, ["edge", "uses", "branches"], "full")
    is_path_start = F.col("before").isNull()
    is_path_end = F.col("after").isNull()
    return (
        edge_pairs.where(is_path_start | is_path_end)
        .groupBy(F.coalesce("before", "after").alias("edge"))
        .agg(
            F.bool_or(is_path_start).alias("is_first"),
            F.bool_or(is_path_end).alias("is_last"),
        )
    )


def _hash_path_occurrences(batch: pa.RecordBatch, window: int) -> tuple:
    """Return every path occurrence in the batch, with a digest of the words it spans."""
    doc_indices = []
    digests = []
    firsts = []
    lasts = []
    documents = zip(
        to_utf8_bytes(batch["text"]),
        _lists_to_numpy(batch["firsts"]),
        _lists_to_numpy(batch["lasts"]),
        strict=True,
    )
    for doc_index, (text, path_starts, path_ends) in enumerate(documents):
        words = text.split()
        path_starts = path_starts[path_starts <= path_ends.max(initial=-1)]
        for first, last in zip(
            path_starts.tolist(),
            path_ends[np.searchsorted(path_ends, path_starts)].tolist(),
            strict=True,
        ):
            doc_indices.append(doc_index)
            digests.append(
                blake2b(
                    b" ".join(words[first : last + window]), digest_size=16
                ).digest()
            )
            firsts.append(first)
            lasts.append(last)
    return doc_indices, digests, firsts, lasts


def _with_source_key(spans: DataFrame) -> DataFrame:
    """Add a ``source`` column holding the smallest key with the same ``digest``."""
    return lookup_join(
        spans, spans.groupBy("digest").agg(F.min("key").alias("source")), ["digest"]
    )


def _filter_later_occurrences(spans: DataFrame) -> DataFrame:
    return _with_source_key(spans).where(F.col("key") > F.col("source"))


def _collect_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect disjoint window ranges per document. Its word count bounds the array size, even with duplicate rows."""
    bounds = (
        F.sort_array(F.collect_set(end)).alias(f"{end}s") for end in ("first", "last")
    )
    return ranges.groupBy(*_DOCUMENT_KEYS).agg(*bounds)


def _lists_to_numpy(lists: pa.Array) -> np.ndarray:
    return lists.to_numpy(zero_copy_only=False)


def _flat_map_documents(
    texts: DataFrame, columns_ddl: str, func: Callable[[pa.RecordBatch], tuple]
) -> DataFrame:
    """Flat-map documents to rows. ``func`` returns each row's document index, then the columns in ``columns_ddl``."""
    schema = StructType(
        texts.select(_DOCUMENT_KEYS).schema.fields
        + StructType.fromDDL(columns_ddl).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(byte_lengths(batch["text"]), TEXT_BATCH_BYTES):
                doc_indices, *output_columns = func(batch[chunk])
                doc_keys = (
                    batch[chunk]
                    .select(_DOCUMENT_KEYS)
                    .take(pa.array(doc_indices, pa.int64()))
                )
                yield pa.record_batch(
                    [*doc_keys.columns, *output_columns], schema=arrow_schema
                )

    return texts.mapInArrow(map_batches, schema)
