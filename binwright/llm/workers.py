"""Utilities for distributing this library to Python workers and accessing files on shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from binwright.plans.shipping import ship_library
from binwright.sources.filesystem import resolve_hadoop_path

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep Arrow batches small: several copies of each are held in off-heap and Python memory.
BATCH_BYTES = 3 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to Python workers and cap the Arrow batch size unless a limit is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    ship_library(spark)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that tasks use to access a path."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its URI. Raise ``FileExistsError`` rather than clear a non-empty folder."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path) and len(filesystem.listStatus(hadoop_path)):
        raise FileExistsError(f"{path} is not empty.")
    filesystem.mkdirs(hadoop_path)
    return resolve_uri(spark, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def task_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream and commit the file to its final path only after the write succeeds.

    Each task attempt writes the same rows to its own hidden temporary file, so the first commit is kept.
    A failed attempt deletes its temporary file, and a lost executor leaves no files visible to readers.
    """
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    final_path = f"{folder}/{name}"
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        if not filesystem.get_file_info(final_path).is_file:
            filesystem.move(temp_path, final_path)
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)
