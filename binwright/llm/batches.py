"""Helpers for processing documents in size-bounded Arrow batches and accessing their buffers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.functions.columns import ColumnOrName, named_struct
from binwright.llm.workers import prepare_workers

SLICE_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions, replacing null text with an empty string."""
    return docs_df.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def fingerprint(value: ColumnOrName) -> Column:
    """Compute a 128-bit hash to shuffle in place of the value. Values with the same hash are treated as equal."""
    return named_struct(high=F.xxhash64(value), low=F.xxhash64(F.lit(1), value))


def map_slices(
    docs_df: DataFrame, map_func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``map_func`` to each partition in slices of about ``SLICE_BYTES`` of text, without splitting documents."""
    prepare_workers(docs_df.sparkSession)

    def iter_slices(batches: Iterable[pa.RecordBatch]) -> Batches:
        for batch in batches:
            yield from slice_batch(batch, pc.binary_length(batch["text"]))

    return docs_df.mapInArrow(lambda batches: map_func(iter_slices(batches)), schema)


def slice_batch(
    batch: pa.RecordBatch, row_sizes: pa.Array, target_size: int = SLICE_BYTES
) -> Batches:
    """Yield contiguous slices whose ``row_sizes`` sum to at most ``target_size`` plus the size of one row."""
    slice_ids = (
        np.cumsum(row_sizes.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    )
    for start, stop in pairwise(
        [*np.unique(slice_ids, return_index=True)[1], len(batch)]
    ):
        yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and boundary offsets of ``texts``, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from contiguous ``values``, split at the given element ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )
