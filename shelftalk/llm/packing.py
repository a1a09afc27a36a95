"""Pack tokenized documents into fixed-capacity training sequences with minimal padding.

Texts are tokenized and split into pieces before any shuffle. The pieces are randomly partitioned into pools of bounded
size, and each pool is bin-packed into evenly filled sequences with the Karmarkar-Karp differencing algorithm.
"""

import math
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shelftalk.llm.arrays import byte_lengths, sizes_to_offsets, slice_by_size
from shelftalk.llm.differencing import pack_bins
from shelftalk.llm.frames import TEXT_BATCH_BYTES, column, text_or_empty
from shelftalk.llm.word_encoder import WordEncoder
from shelftalk.workspace import materialize


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    key: str = "doc_id",
    text: str = "text",
    *,
    end_id: int,
    capacity: int = 2048,
    grain: int = 512,
    pool_pieces: int = 8192,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and pack the tokens into sequences of at most ``capacity``.

    A long document first fills whole sequences. The remainder is split at most once, at its last multiple of
    ``grain``, producing small pieces that fill gaps. Setting ``grain`` equal to ``capacity`` disables this split,
    at the cost of a few percent of padding.

    Returns one row per piece: ``key``, its ``start`` and ``length`` within the document's ``doc_tokens``, its ``ids``
    (if ``with_ids``), ``ids_crc32`` over the ids as little-endian 32-bit integers, its ``sequence_id``, and its
    ``offset`` in that sequence. Sequence ids may have gaps. A null or empty text yields only ``end_id``. Keys are
    passed through, so null keys and duplicate rows are packed like any others. Other columns are ignored, and empty
    input gives empty output. The tokenizer file is read only on the driver.
    """
    if min(capacity, grain, pool_pieces) < 1:
        raise ValueError(
            "the capacity, the grain and the size of pools must be positive"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = docs.select(column(key).alias("key"), text_or_empty(text).alias("text"))
    piece_ddl = (
        "start long, length long, ids_crc32 long, doc_tokens long"
        + ", ids array<int>" * with_ids
    )
    schema = StructType([texts.schema["key"], *StructType.fromDDL(piece_ddl)])

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(Tokenizer.from_str(tokenizer_json)).encode
        for batch in batches:
            for row_slice in slice_by_size(
                byte_lengths(batch["text"]), 2 * TEXT_BATCH_BYTES
            ):
                pieces = _pieces(
                    batch["key"][row_slice],
                    encode(batch["text"][row_slice]),
                    end_id,
                    capacity,
                    grain,
                )
                yield pieces.select(schema.names)
        # Workers are reused, and Arrow would otherwise retain this task's peak memory allocation.
        del encode
        pa.default_memory_pool().release_unused()

    # Materialize the random key so a retried task cannot assign a piece to a different pool.
    keyed_pieces = texts.mapInArrow(tokenize_and_split, schema).withColumn(
        "draw", F.xxhash64(F.monotonically_increasing_id())
    )
    pieces = materialize(keyed_pieces, "pieces")
    num_pools = max(1, math.ceil(pieces.count() / pool_pieces))

    def pack_pool(pool_key: tuple, pool: pa.Table) -> pa.Table:
        # Sort only the lengths, so the token ids are not copied and stay in their original batches.
        order = np.argsort(pool["draw"].to_numpy(), kind="stable")
        bins, offsets = np.empty((2, len(order)), np.int64)
        bins[order], offsets[order] = _assign_bins_and_offsets(
            pool["length"].to_numpy()[order], capacity
        )
        pool = pool.select(schema.names)
        sequence_ids = bins * num_pools + pool_key[0].as_py()
        return pool.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    output_schema = StructType(
        [*schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    grouped_by_pool = pieces.withColumn(
        "pool", F.pmod("draw", F.lit(num_pools))
    ).groupBy("pool")
    return grouped_by_pool.applyInArrow(pack_pool, output_schema).withColumnRenamed(
        "key", key
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Combine packed pieces into one row per sequence with ``n_tokens``, ``piece_offsets`` and ``input_ids``.

    ``input_ids`` is padded to ``capacity``, unless its length is a power of two and so fits a smaller batch shape.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    input_ids = F.concat(
        F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), pad_length)
    )
    return sequences.select(
        "sequence_id",
        n_tokens,
        F.col("pieces.offset").alias("piece_offsets"),
        input_ids.alias("input_ids"),
    )


def _pieces(
    keys: pa.Array, encoded: pa.ListArray, end_id: int, capacity: int, grain: int
) -> pa.RecordBatch:
    doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.flatten().to_numpy(), doc_offsets[1:], end_id).astype(
        "<i4", copy=False
    )
    doc_lengths = np.diff(doc_offsets) + 1
    num_full, remainder = np.divmod(doc_lengths, capacity)
    sizes = np.stack(
        [
            np.full_like(remainder, capacity),
            remainder - remainder % grain,
            remainder % grain,
        ],
        axis=1,
    )
    repeats = np.column_stack([num_full, sizes[:, 1:] > 0])
    lengths = np.repeat(sizes, repeats.ravel())
    doc_indices = np.repeat(np.arange(len(doc_lengths)), repeats.sum(axis=1))
    piece_offsets = sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            "key": keys.take(doc_indices),
            "start": piece_offsets[:-1] - sizes_to_offsets(doc_lengths)[doc_indices],
            "length": lengths,
            "ids_crc32": [crc32(piece) for piece in np.split(ids, piece_offsets[1:-1])],
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pa.ListArray.from_arrays(piece_offsets, ids),
        }
    )


def _assign_bins_and_offsets(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin and its token offset within that bin."""
    bins = pack_bins(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    global_offsets = sizes_to_offsets(lengths[order])[:-1]
    offsets = np.empty_like(global_offsets)
    offsets[order] = (
        global_offsets - global_offsets[np.searchsorted(bins[order], bins[order])]
    )
    return bins, offsets
