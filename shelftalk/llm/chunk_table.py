"""A cache from text chunks to token ids, so that each distinct chunk is tokenized only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shelftalk.llm.arrays import split_at_offsets, sizes_to_offsets, to_utf8_bytes

# Token ids are serialized as little-endian int32, with this delimiter after each chunk.
END_OF_CHUNK = -1


class ChunkCache:
    """Caches the token ids of up to ``capacity`` chunks. It is cleared when full, which affects only performance."""

    def __init__(
        self, tokenize: Callable[[list[bytes]], np.ndarray], capacity: int = 1_000_000
    ):
        self._segment = tokenize
        self._capacity = capacity
        self._known = {}

    def look_up(self, chunks: list[bytes]) -> bytes:
        """Return the serialized token ids of the given distinct chunks, tokenizing any cache misses."""
        if len(self._known) + len(chunks) > self._capacity:
            self._known.clear()
        if misses := [chunk for chunk in chunks if chunk not in self._known]:
            token_ids = self._segment(misses).astype("<i4")
            chunk_ends = np.flatnonzero(token_ids == END_OF_CHUNK) + 1
            self._known.update(
                zip(
                    misses,
                    to_utf8_bytes(
                        split_at_offsets(
                            token_ids.tobytes(), np.append(0, chunk_ends) * 4
                        )
                    ),
                    strict=True,
                )
            )
        return b"".join(map(self._known.__getitem__, chunks))


def gather_token_ids(
    serialized_ids: bytes,
    chunk_indices: pa.Array | np.ndarray,
    chunk_counts: np.ndarray,
) -> pa.ListArray:
    """Assemble each text's token ids, given its number of chunks and each chunk's index in ``serialized_ids``."""
    values = np.frombuffer(serialized_ids, "<i4")
    is_token = values != END_OF_CHUNK
    chunk_ends = np.flatnonzero(~is_token)
    ids_by_chunk = pa.ListArray.from_arrays(
        np.append(0, chunk_ends - np.arange(len(chunk_ends))), values[is_token]
    )
    gathered = ids_by_chunk.take(chunk_indices)
    return pa.ListArray.from_arrays(
        gathered.offsets.take(sizes_to_offsets(chunk_counts)), gathered.values
    )
