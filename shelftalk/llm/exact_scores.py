"""Exact, arbitrary-precision inner products of integer vectors, with an order-preserving binary encoding."""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shelftalk.llm.arrays import to_padded_matrix
from shelftalk.llm.frames import column

# ``score`` is null if it overflows a long; ``exact`` stores any score in an order-preserving binary encoding.
SCORE_SCHEMA = "score long, exact binary"
# Below this magnitude, doubles represent every integer exactly; at or above it, every double is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52
_LENGTH_BIAS = 1 << 15


def quantize(vector: Column, scale: float) -> Column:
    """Multiply each element by ``scale`` and floor it, as a double. Non-finite products become null."""

    def quantize_element(element: Column) -> Column:
        scaled = element.cast("double") * scale
        return F.when(
            F.abs(scaled) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(scaled).cast("double")
        ).when(F.abs(scaled) < math.inf, scaled)

    return F.transform(vector, quantize_element)


def select_valid_vectors(
    df: DataFrame, key_col: str, vector_col: str, *passthrough_cols: Column
) -> DataFrame:
    """Select ``key``, ``vector`` and the passthrough columns from rows with a non-null key and a finite vector."""
    is_integral = isinstance(
        df.select(column(vector_col)).schema[0].dataType.elementType, IntegralType
    )
    values = column(vector_col).cast("array<long>" if is_integral else "array<double>")
    typed_df = df.select(
        column(key_col).cast("long").alias("key"),
        values.alias("vector"),
        *passthrough_cols
    )
    return typed_df.filter(
        F.isnotnull("key")
        & F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def to_integer_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as rows, truncated or zero-padded to ``width``, and downcast to int8 or int16 if they fit."""
    matrix = to_padded_matrix(vectors)[:, :width]
    matrix = np.pad(matrix, [(0, 0), (0, width - matrix.shape[1])])
    low = matrix.min(initial=0)
    high = matrix.max(initial=0)
    safe_dtypes = (
        dtype
        for dtype in (np.int8, np.int16)
        if np.iinfo(dtype).min <= low and high <= np.iinfo(dtype).max
    )
    return matrix.astype(next(safe_dtypes, matrix.dtype))


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` exactly, falling back to Python ints only where doubles could lose precision."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    with np.errstate(over="ignore", invalid="ignore"):
        l1_norms = np.abs(left_float).sum(axis=1)
        approx_scores = left_float @ right_float.T
        right_bound = (
            2.0 ** (8 * right.itemsize)
            if right.itemsize <= 2
            else np.abs(right_float).max(initial=0)
        )
        if l1_norms.max(initial=0) * right_bound < _INTEGRAL_DOUBLE_THRESHOLD:
            return approx_scores.astype(np.int64)
        is_safe = (
            np.outer(l1_norms, np.abs(right_float).max(axis=1, initial=0))
            < _INTEGRAL_DOUBLE_THRESHOLD
        )
    scores = np.where(is_safe, approx_scores, 0).astype(np.int64).astype(object)
    to_python_ints = np.frompyfunc(int, 1, 1)
    for row in np.flatnonzero(~is_safe.all(axis=1)):
        scores[row, ~is_safe[row]] = to_python_ints(
            right[~is_safe[row]]
        ) @ to_python_ints(left[row])
    return scores


def score_columns(scores: Iterable[int]) -> dict[str, pa.Array]:
    """Convert scores to Arrow columns matching ``SCORE_SCHEMA``."""
    scores = list(map(int, scores))
    return {
        "score": pa.array(
            [score if -(2**63) <= score < 2**63 else None for score in scores],
            pa.int64(),
        ),
        "exact": pa.array(list(map(_encode_score, scores)), pa.binary()),
    }


def _encode_score(score: int) -> bytes:
    """Encode a score as a two-byte biased signed length, followed by that many bytes of its two's complement."""
    num_bytes = (score.bit_length() + 7) // 8
    return (_LENGTH_BIAS + (num_bytes if score > 0 else -num_bytes)).to_bytes(2) + (
        score % 256**num_bytes
    ).to_bytes(num_bytes)


def read_exact(exact: bytes) -> int:
    """Decode a value of the ``exact`` column into an integer score."""
    signed_length = int.from_bytes(exact[:2]) - _LENGTH_BIAS
    return int.from_bytes(exact[2:]) - (256**-signed_length if signed_length < 0 else 0)
