"""Hash and remove sliding word windows in a batch of texts. A window's index is the index of its first word."""

import re
from itertools import compress

import numpy as np
from xxhash import xxh3_64_intdigest

from shelftalk.llm.arrays import sizes_to_offsets, concat_ranges

_WORD_AND_SPACE = re.compile(rb"\S+\s*")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_words(texts: list[bytes], padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words followed by ``padding`` zeros, and the offset of each text's words."""
    hashes = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    return np.concatenate([*hashes, np.zeros(padding, np.uint64)]), sizes_to_offsets(
        [len(text_hashes) for text_hashes in hashes]
    )


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining two halves, which may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER + right
    mixed ^= mixed >> np.uint64(29)
    return mixed


def find_minimizer_spans(
    texts: list[bytes], window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, minimizer, and first and last window index of each run of windows sharing a minimizer."""
    ngram_size = max(1, window_size // 4)
    hashes, offsets = _hash_words(texts, window_size)
    minimizers = _sliding_reduce(
        _sliding_reduce(hashes, ngram_size, _combine_hashes),
        window_size - ngram_size + 1,
        np.minimum,
    )
    window_counts = (np.diff(offsets) - window_size + 1).clip(0)
    minimizers = minimizers[concat_ranges(offsets[:-1], window_counts)]
    text_starts = sizes_to_offsets(window_counts)
    bounds = np.union1d(
        np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, text_starts
    )
    text_indices = np.searchsorted(text_starts, bounds[:-1], "right") - 1
    base = text_starts[text_indices]
    return (
        text_indices,
        minimizers[bounds[:-1]].view(np.int64),
        bounds[:-1] - base,
        bounds[1:] - 1 - base,
    )


def find_edge_occurrences(
    texts: list[bytes],
    first_windows: np.ndarray,
    last_windows: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, ...]:
    """Return the text index, hash, next window's hash (0 at the end of a text) and index of each window in the ranges."""
    hashes, offsets = _hash_words(texts, window_size)
    edges = _sliding_reduce(hashes, window_size, _combine_hashes).view(np.int64)
    starts = np.concatenate(first_windows)
    sizes = np.concatenate(last_windows) - starts + 1
    text_indices = np.repeat(
        np.repeat(
            np.arange(len(texts)), [len(range_starts) for range_starts in first_windows]
        ),
        sizes,
    )
    window_indices = concat_ranges(starts, sizes)
    positions = offsets[text_indices] + window_indices
    return (
        text_indices,
        edges[positions],
        np.where(
            positions + window_size < offsets[text_indices + 1], edges[positions + 1], 0
        ),
        window_indices,
    )


def remove_windows(
    text: bytes, first_windows: np.ndarray, last_windows: np.ndarray, window_size: int
) -> tuple:
    """Remove sorted ranges of windows from a text.

    Return the new text (None if unchanged), the original word count, the removed word count and the removed spans.
    """
    if not len(first_windows):
        return None, len(text.split()), 0, []
    stops = last_windows + window_size
    has_gap = first_windows[1:] > stops[:-1]
    starts = first_windows[np.append(True, has_gap)]
    stops = stops[np.append(has_gap, True)]
    words = _WORD_AND_SPACE.findall(text)
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(starts, stops - starts)] = False
    spans = list(zip(starts.tolist(), stops.tolist(), strict=True))
    return (
        b"".join(compress(words, keep_mask.tolist())).rstrip(),
        len(words),
        int((stops - starts).sum()),
        spans,
    )
