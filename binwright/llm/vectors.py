"""Utilities for converting embeddings to matrices and applying pseudo-random rotations."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate number of values per tile, which bounds task memory regardless of vector dimension.
TILE_VALUES = 2**21

_ROTATION_PASSES = 3


def validate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one row per non-null ``vec_id`` as ``id``, with its ``embedding`` as ``vector`` (null if invalid).

    A vector is invalid if it is null or all zeros, or has a null or non-finite component. Rows that share an id are
    deduplicated by keeping the valid vector that sorts first.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, vector).alias("vector"),
    )
    return (
        rows.filter("id IS NOT NULL").groupBy("id").agg(F.min("vector").alias("vector"))
    )


def padded_length(max_dim: int | None, min_length: int = 1) -> int:
    """Return the zero-padded vector length: the smallest power of two at least ``max_dim`` and ``min_length``."""
    return 1 << (max(max_dim or 1, min_length) - 1).bit_length()


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded to ``length``."""
    sizes = np.asarray(pc.list_value_length(vectors))
    values = np.asarray(pc.list_flatten(vectors))
    rows = np.zeros((len(sizes), length))
    rows[np.arange(length) < sizes[:, None]] = values
    return rows


def rescale_rows(rows: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def unit(rows: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows must be non-zero."""
    rows = rescale_rows(rows)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def pseudo_rotate(rows: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """Rotate rows using random sign flips and fast Hadamard transforms. Row length must be a power of two.

    This takes O(d log d) time per row, and each row's result is independent of the other rows in the batch.
    """
    num_rows, length = rows.shape
    values = rows.T.copy()
    scratch = np.empty((length, num_rows))
    for signs in np.random.default_rng(seed).choice(
        [-1.0, 1.0], (_ROTATION_PASSES, length, 1)
    ):
        values *= signs / math.sqrt(length)
        for level in range(length.bit_length() - 1):
            shape = (length >> (level + 1), 2, num_rows << level)
            halves = values.reshape(shape)
            combined = scratch.reshape(shape)
            np.add(halves[:, 0], halves[:, 1], out=combined[:, 0])
            np.subtract(halves[:, 0], halves[:, 1], out=combined[:, 1])
            values, scratch = scratch, values
    return values.T


def split_range(start: int, stop: int, length: int) -> list[slice]:
    """Split ``[start, stop)`` into consecutive slices of at most ``length`` elements."""
    return [
        slice(offset, min(offset + length, stop))
        for offset in range(start, stop, length)
    ]
