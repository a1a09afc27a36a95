"""Small numpy and Arrow routines for the work inside tasks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text, none of which is null."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Each text as bytes, whose ``split`` and ``lower`` know only ASCII white space and letters."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start, ..., start + size - 1``, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``. A larger item has a slice to itself."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch(
    batches: Iterable[pa.RecordBatch],
    sizes_of: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are as large as ``limit`` allows, however they arrived."""
    held, room = [], limit
    for batch in batches:
        offsets = sizes_to_offsets(sizes_of(batch))
        start = 0
        while start < batch.num_rows:
            stop = max(
                int(np.searchsorted(offsets, offsets[start] + room, "right")) - 1,
                start + (not held),
            )
            held.append(batch[start:stop])
            room = room - (offsets[stop] - offsets[start])
            start = stop
            if stop < batch.num_rows:
                yield pa.concat_batches(held)
                held, room = [], limit
    if held:
        yield pa.concat_batches(held)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """A column of lists without nulls as the rows of a matrix, padded with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(
        (len(sizes), sizes.max(initial=0) if width is None else width), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix
