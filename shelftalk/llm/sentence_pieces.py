"""SentencePiece encoding through a corpus-wide table of distinct chunks, and decoding.

If no piece has a whitespace marker after another character, no piece can cross a word boundary. A text's encoding is
then the concatenation of its chunks' encodings, where a chunk is a run of markers and the word that follows it.

Texts are dictionary-encoded in blocks, as indices into each block's list of distinct chunks. Only these dictionaries
are shuffled, partitioned by chunk hash, so each chunk is tokenized once, by one task, for the whole corpus. The token
ids are then joined back to their blocks, which are bucketed to avoid a shuffle. Each word is therefore shuffled once
per block, regardless of its frequency.
"""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from shelftalk.llm.arrays import (
    byte_lengths,
    split_at_offsets,
    sizes_to_offsets,
    rebatch,
    to_utf8_bytes,
)
from shelftalk.llm.chunk_table import END_OF_CHUNK, ChunkCache, gather_token_ids
from shelftalk.llm.frames import column, text_or_empty
from shelftalk.operators.partitions import get_shuffle_partitions
from shelftalk.workspace import Workspace

_WORD_START_MARKER = "▁"
# This byte never occurs in valid UTF-8.
_CHUNK_SEPARATOR = b"\xff"


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    key: str = "doc_id",
    text: str = "text",
    *,
    round_trip: bool = False,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per input row, with ``key`` and the text's SentencePiece token ``ids``, without BOS or EOS.

    With ``round_trip``, a ``decoded`` column is computed in the same pass, avoiding a second transfer to Python.

    Null text is treated as empty and encodes to no ids. Keys are only passed through, so they may be null or
    duplicated. Other columns are ignored, and empty input gives empty output. A task holds about ``block_bytes`` of
    text at a time, or a single longer text. The model file is read only on the driver, and is rejected if its pieces
    can cross word boundaries.
    """
    model = Path(model_path).read_bytes()
    _validate_word_boundaries(SentencePieceProcessor(model_proto=model))
    num_partitions = get_shuffle_partitions(docs)
    texts = docs.select(column(key).alias("key"), text_or_empty(text).alias("text"))
    blocks = _write_bucketed(
        _split_into_blocks(texts, model, num_partitions, block_bytes),
        "block",
        num_partitions,
    )

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        cache = ChunkCache(lambda chunks: _segment(processor, chunks))
        for batch in batches:
            chunk_lists = (
                zstandard.decompress(compressed).split(_CHUNK_SEPARATOR)
                for compressed in to_utf8_bytes(batch["chunks"])
            )
            compressed_ids = pa.array(
                [zstandard.compress(cache.look_up(chunks)) for chunks in chunk_lists],
                pa.binary(),
            )
            yield pa.record_batch(
                [batch["block"], batch["share"], compressed_ids],
                ["block", "share", "run"],
            )

    def assemble_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        token_buffer = b"".join(
            map(
                zstandard.decompress,
                block_responses.sort_by("share")["run"].to_pylist(),
            )
        )
        chunk_indices = block["slots"].combine_chunks()
        ids = gather_token_ids(
            token_buffer,
            np.frombuffer(b"".join(to_utf8_bytes(chunk_indices)), "<i4"),
            byte_lengths(chunk_indices) // 4,
        )
        decoded = (
            {"decoded": _decode_batch(SentencePieceProcessor(model_proto=model), ids)}
            if round_trip
            else {}
        )
        return pa.table({"key": block["key"], "ids": ids, **decoded})

    requests = blocks.select("block", F.inline("requests")).repartitionById(
        num_partitions, "share"
    )
    responses = requests.mapInArrow(encode_chunks, "block long, share int, run binary")
    schema = StructType(
        [
            texts.schema["key"],
            *StructType.fromDDL("ids array<int>" + ", decoded string" * round_trip),
        ]
    )
    cogrouped = (
        blocks.select("block", "key", "slots")
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
    )
    return cogrouped.applyInArrow(assemble_block, schema).withColumnRenamed("key", key)


def decode_pieces(df: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, replacing any existing column with that name.

    Null or empty ids decode to an empty string. An out-of-vocabulary id makes the result null.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model)
        for id_lists in batches:
            yield _decode_batch(processor, id_lists)

    return df.withColumn("decoded", decode(column(ids)))


def _decode_batch(processor: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [_decode(processor, ids) for ids in id_lists.to_numpy(zero_copy_only=False)],
        pa.string(),
    )


def _decode(processor: SentencePieceProcessor, ids: np.ndarray | None) -> str | None:
    if ids is None or not len(ids):
        return ""
    if not 0 <= ids.min() <= ids.max() < processor.get_piece_size():
        return None
    return processor.decode(ids.astype(np.int32).tolist())


def _validate_word_boundaries(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if (
        any(_WORD_START_MARKER in piece.lstrip(_WORD_START_MARKER) for piece in pieces)
        or processor.normalize("a") != f"{_WORD_START_MARKER}a"
    ):
        raise ValueError(
            "the model must mark the start of every word, and have no piece that spans two words"
        )


def _segment(processor: SentencePieceProcessor, chunks: list[bytes]) -> np.ndarray:
    """Encode chunks into a flat id array. The processor restores the leading marker, unless nothing follows it."""
    marker_only_ids = [processor.piece_to_id(_WORD_START_MARKER)]
    encoded = processor.encode([chunk[1:].decode() for chunk in chunks], num_threads=1)
    return np.fromiter(
        chain.from_iterable(
            (*(ids or marker_only_ids), END_OF_CHUNK) for ids in encoded
        ),
        np.int32,
    )


def _split_into_chunks(
    processor: SentencePieceProcessor, texts: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the chunks of the normalized texts, with markers replaced by spaces, and each text's chunk offset."""
    normalized = [
        processor.normalize(text.decode(errors="replace"))
        .replace(_WORD_START_MARKER, " ")
        .encode()
        for text in to_utf8_bytes(texts)
    ]
    data = b"".join(normalized)
    text_offsets = sizes_to_offsets([len(text) for text in normalized])
    is_marker = np.frombuffer(data, np.uint8) == ord(" ")
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_marker[1:] > is_marker[:-1]
    is_start[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_start)
    return split_at_offsets(data, chunk_offsets).dictionary_encode(), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _split_into_blocks(
    texts: DataFrame, model: bytes, num_partitions: int, block_bytes: int
) -> DataFrame:
    """Dictionary-encode each text as a ``block`` id and its chunk indices (``slots``).

    The first row of each block holds the block's distinct chunks, grouped by the partition that tokenizes them.
    """
    columns_ddl = (
        "block long, slots binary, requests array<struct<share: int, chunks: binary>>"
    )
    schema = StructType([texts.schema["key"], *StructType.fromDDL(columns_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        # Add a per-row overhead so that empty texts also count towards the block size.
        for block_index, block in enumerate(
            rebatch(
                batches, lambda batch: byte_lengths(batch["text"]) + 16, block_bytes
            )
        ):
            chunks, text_offsets = _split_into_chunks(processor, block["text"])
            distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
            partition_ids = (
                np.fromiter(map(crc32, distinct_chunks), np.int64, len(distinct_chunks))
                % num_partitions
            )
            # Sorted chunks, and their ids, compress much better.
            order = pc.sort_indices(chunks.dictionary).to_numpy()
            order = order[np.argsort(partition_ids[order], kind="stable")]
            used_partitions, partition_offsets = np.unique(
                partition_ids[order], return_index=True
            )
            requests = [
                (
                    partition_id,
                    zstandard.compress(_CHUNK_SEPARATOR.join(partition_chunks)),
                )
                for partition_id, partition_chunks in zip(
                    used_partitions.tolist(),
                    np.split(distinct_chunks[order], partition_offsets)[1:],
                    strict=True,
                )
            ]
            chunk_indices = np.argsort(order).astype("<i4")[chunks.indices.to_numpy()]
            block_ids = np.full(
                block.num_rows, block_index << 32 | TaskContext.get().partitionId()
            )
            output_columns = [
                split_at_offsets(chunk_indices.tobytes(), text_offsets * 4),
                [requests] + [None] * (block.num_rows - 1),
            ]
            yield pa.record_batch(
                [block["key"], block_ids, *output_columns], schema=arrow_schema
            )

    return texts.mapInArrow(build_blocks, schema)


def _write_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Write a scratch table that can be grouped by ``key`` without a shuffle. Its catalog entry is dropped at once."""
    spark = df.sparkSession
    table_name = f"shelftalk_{uuid4().hex}"
    path = Workspace(spark).path("blocks")
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=path, compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
