"""File operations for any Hadoop-compatible file system: local disk, HDFS or an object store."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or ()
    )


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small UTF-8 file, creating its parent directories."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, content: str) -> None:
    """Write a small file to a temporary sibling path and rename it, so that readers never see a partial write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_path = fs.makeQualified(hadoop_path)
    temp_path = hadoop.Path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.draft")
    if fs.isDirectory(hadoop_path):
        raise IsADirectoryError(path)
    write_text(spark, temp_path.toString(), content)
    if not fs.rename(temp_path, hadoop_path):
        # Some file systems only replace an existing file when given the OVERWRITE option.
        overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, hadoop_path, overwrite
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
