"""Build and configure a SparkSession with the library's default settings."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Checkpointed training vectors would otherwise remain on disk after model fitting.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their plans, and one report generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site for every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Run data expands to about four times its stored size in a shuffle.
INPUT_BYTES_PER_PARTITION = 32 * 2**20
MAX_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when using ``spark-submit``.

    These settings do not affect results, so any other session works too.
    """
    builder = SparkSession.builder.appName("binwright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Raise the initial shuffle partition count to fit the input, unless it is set. AQE coalesces small partitions."""
    num_partitions = min(
        math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION), MAX_PARTITIONS
    )
    is_unset = spark.conf.get(INITIAL_PARTITIONS_SETTING, None) is None
    if is_unset and num_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(INITIAL_PARTITIONS_SETTING, num_partitions)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
