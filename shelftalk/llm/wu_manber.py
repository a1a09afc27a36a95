"""Multi-pattern byte string search that skips most of the text (Wu and Manber, 1994).

A window as long as the shortest pattern slides over the text. The block at its end is looked up in a *shift table*,
which gives how far the window can advance without missing a match. When the shift is zero, the block's hash selects the
*bucket* of patterns whose window ends in that block, a hash of the whole window filters the bucket, and the remaining
candidates are verified against the text.

A short pattern would limit every shift, so patterns are grouped by length and each group has its own tables. The
text is split into lanes that are scanned in lockstep, so each step takes only a few vectorized operations.
"""

from collections.abc import Iterator

import numpy as np

from shelftalk.llm.arrays import concat_ranges, slice_by_size

_GROUP_LENGTH_BOUNDARIES = (6, 12, 24)
_MAX_WINDOW_BYTES = 255
_LANE_BYTES = 1024
_COMPARE_BATCH_SIZE = 1 << 18
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class _BlockHasher:
    """Hash arbitrary slices of a byte string, reading eight bytes at a time."""

    def __init__(self, data: bytes):
        self.size = len(data)
        self._from_each_byte = np.ndarray(
            len(data) + 1, "<u8", data + bytes(8), strides=1
        )

    def hashes(self, starts: np.ndarray, size: int, bits: int) -> np.ndarray:
        """Return a ``bits``-bit hash of the ``size`` bytes at each start offset."""
        state = np.zeros(len(starts), np.uint64)
        for offset in range(0, size, 8):
            mask = np.uint64(256 ** min(8, size - offset) - 1)
            state = (
                state
                ^ state >> np.uint64(29)
                ^ self._from_each_byte[starts + offset] & mask
            ) * _GOLDEN_RATIO
        return (state >> np.uint64(64 - bits)).astype(np.int64)


class _PatternGroup:
    """Shift table and hash buckets for patterns of at least ``window`` bytes."""

    def __init__(
        self,
        source: _BlockHasher,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        window: int,
    ):
        self.window = window
        self._block = min(window, max(4, min(window // 2, 16)))
        self._bits = min(25, (4 * len(pattern_ids) * window).bit_length() + 4)
        self._shifts = np.full(1 << self._bits, window - self._block + 1, np.uint8)
        # Later blocks have smaller shifts, so the last value written to a slot is its minimum.
        for end in range(self._block, window + 1):
            self._shifts[self._slots(source, starts + end)] = window - end
        keys = self._bucket_keys(source, starts)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = pattern_ids[order]

    def _slots(self, hasher: _BlockHasher, ends: np.ndarray) -> np.ndarray:
        return hasher.hashes(ends - self._block, self._block, self._bits)

    def _bucket_keys(self, hasher: _BlockHasher, starts: np.ndarray) -> np.ndarray:
        return self._slots(hasher, starts + self.window) << 32 | hasher.hashes(
            starts, self.window, 32
        )

    def halts(self, hasher: _BlockHasher) -> np.ndarray:
        """Return the start offsets of the windows whose shift is zero."""
        ends = np.arange(self.window, hasher.size + 1, _LANE_BYTES)
        limits = np.minimum(ends + _LANE_BYTES, hasher.size + 1)
        zero_shift_ends = [ends[:0]]
        while len(ends):
            shifts = self._shifts[self._slots(hasher, ends)]
            zero_shift_ends.append(ends[shifts == 0])
            ends = ends + np.maximum(shifts, 1)
            ends, limits = ends[ends < limits], limits[ends < limits]
        return np.concatenate(zero_shift_ends) - self.window

    def candidates(
        self, hasher: _BlockHasher
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions and pattern ids of candidate matches in bounded batches."""
        positions = self.halts(hasher)
        keys = self._bucket_keys(hasher, positions)
        bucket_starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in slice_by_size(counts, _COMPARE_BATCH_SIZE):
            yield np.repeat(positions[batch], counts[batch]), self._patterns[
                concat_ranges(bucket_starts[batch], counts[batch])
            ]


class PatternSet:
    """Searchable set of non-empty patterns ``source[starts[i]:stops[i]]``. The slices may overlap and are not copied."""

    def __init__(self, source: bytes, starts: np.ndarray, stops: np.ndarray):
        self._source = source
        self._starts = starts
        self._stops = stops
        hasher = _BlockHasher(source)
        sizes = stops - starts
        group_ids = np.searchsorted(_GROUP_LENGTH_BOUNDARIES, sizes, "right")
        self._groups = [
            _PatternGroup(
                hasher,
                pattern_ids,
                starts[pattern_ids],
                min(int(sizes[pattern_ids].min()), _MAX_WINDOW_BYTES),
            )
            for pattern_ids in (
                np.flatnonzero(group_ids == group_id)
                for group_id in np.unique(group_ids)
            )
        ]

    def find(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern id of every match, including overlapping ones, sorted by position."""
        hasher = _BlockHasher(text)
        matches = [np.empty((2, 0), np.int64)]
        for group in self._groups:
            for positions, pattern_ids in group.candidates(hasher):
                candidates = zip(
                    positions.tolist(),
                    self._starts[pattern_ids].tolist(),
                    self._stops[pattern_ids].tolist(),
                )
                is_match = [
                    text.startswith(self._source[start:stop], position)
                    for position, start, stop in candidates
                ]
                matches.append(
                    np.stack([positions, pattern_ids])[:, np.array(is_match, bool)]
                )
        positions, pattern_ids = np.concatenate(matches, axis=1)
        order = np.argsort(positions, kind="stable")
        return positions[order], pattern_ids[order]
