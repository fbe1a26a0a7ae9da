"""Ingest deliveries of exported run files, given as rows of ``file_path`` and ``file_text``.

Files come from many producers and are treated as untrusted: invalid files and records are
quarantined with a reason and never fail the rest of the load.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwright.functions.columns import any_of
from binwright.functions.names import is_blank
from binwright.plans.skew import repartition_small_input
from binwright.plans.staging import run_concurrently, stage
from binwright.schema import EXPORT_COLUMNS, RUN_COLUMNS
from binwright.sources import csv_text, json_text, tables

_READERS = {"csv": csv_text, "json": json_text}


@dataclass(frozen=True)
class Delivery:
    """A parsed batch of files: ``files`` holds each file's ``status``, and ``records`` the rows of the valid files."""

    files: DataFrame
    records: DataFrame

    @property
    def runs(self) -> DataFrame:
        """The valid records, with their source file and position in that file."""
        return self.records.filter("problem IS NULL").drop("problem", "record")

    @property
    def quarantine(self) -> DataFrame:
        """Invalid records and rejected files, each with a ``reason``; ``row_label`` is null for rejected files."""
        invalid_records = self.records.filter("problem IS NOT NULL")
        rejected_files = self.files.filter("status != 'ok'").selectExpr(
            "file_path", "status AS reason"
        )
        return invalid_records.selectExpr(
            "file_path", "row_label", "problem AS reason", "record"
        ).unionByName(rejected_files, allowMissingColumns=True)

    @property
    def manifest(self) -> DataFrame:
        """One row per file, with its format, status, missing columns, and loaded and quarantined row counts."""
        counts = self.records.groupBy("file_path").agg(
            F.count("*").alias("found"), F.count("problem").alias("bad")
        )
        return self.files.join(counts, "file_path", "left").selectExpr(
            *self.files.columns,
            "coalesce(found - bad, 0) AS rows_loaded",
            "coalesce(bad, 0) AS rows_quarantined",
        )


def read_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the non-empty files under paths or glob patterns as rows of ``file_path`` and ``file_text``."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.selectExpr("_metadata.file_path AS file_path", "value AS file_text")


def with_format(files: DataFrame) -> DataFrame:
    """Add ``file_format`` from the case-insensitive file extension; null for unsupported extensions."""
    extension = F.regexp_substr(F.lower("file_path"), F.lit(r"(?<=\.)[^.]*\z"))
    return files.withColumn("file_format", F.when(extension.isin(*_READERS), extension))


def parse(
    files: DataFrame,
    formats: Sequence[str] = tuple(_READERS),
    with_extras: bool = False,
) -> Delivery:
    """Parse files by their ``file_format`` column, marking any format not in ``formats`` as unsupported.

    Extra columns are kept in ``extras`` if ``with_extras`` is set, and dropped otherwise.
    """
    parsed_files = stage(_open_files(files, formats))
    valid_files = parsed_files.filter("status = 'ok'")
    record_dfs = (
        _READERS[name].records(valid_files.filter(F.col("file_format") == name))
        for name in formats
    )
    record_if_invalid = F.when(F.col("problem").isNotNull(), F.col("record"))
    records = reduce(DataFrame.unionByName, record_dfs).withColumn(
        "record", record_if_invalid
    )
    records = records if with_extras else records.drop("extras")
    return Delivery(
        parsed_files.select("file_path", "file_format", "status", "missing_columns"),
        stage(records),
    )


def _open_files(files: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Determine each file's ``status`` and prepare its content for its reader, in a single scan."""
    text = F.col("file_text")
    without_bom = F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)
    parsed_files = (
        repartition_small_input(files, "file_path")
        .withColumn("file_text", without_bom)
        .select("file_path", "file_format", F.when(~is_blank(text), text).alias("body"))
    )
    for name in formats:
        parsed_files = _READERS[name].open_files(parsed_files)
    header = F.coalesce(*(f"{name}_header" for name in formats))
    missing_columns = F.coalesce(
        F.array_except(F.lit(list(EXPORT_COLUMNS)), header), F.array()
    )
    status = (
        F.when(
            F.col("file_format").isNull() | ~F.col("file_format").isin(*formats),
            "unsupported",
        )
        .when(header.isNull(), "unreadable")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .when(any_of(F.col(f"{name}_has_records") for name in formats), "ok")
        .otherwise("empty")
    )
    return parsed_files.drop("body").withColumns(
        {"missing_columns": missing_columns, "status": status}
    )


def load(files: DataFrame, table: str) -> DataFrame:
    """Incrementally load new files into a table and return the table's full manifest.

    A load's runs, quarantine and manifest are committed atomically, so restarting after an interruption
    neither skips a file nor loads one twice.
    """
    spark = files.sparkSession
    if tables.list_commits(spark, table):
        files = files.join(
            read_completed_loads(spark, table, "manifest"), "file_path", "left_anti"
        )
    delivery = parse(with_format(files))
    load_dir = tables.allocate_next_version(spark, table, "load").path
    run_concurrently(
        spark,
        lambda: delivery.runs.select(*RUN_COLUMNS, "file_path").write.parquet(
            f"{load_dir}/runs"
        ),
        lambda: delivery.quarantine.write.parquet(f"{load_dir}/quarantine"),
        lambda: delivery.manifest.write.parquet(f"{load_dir}/manifest"),
    )
    tables.mark_finished(spark, load_dir)
    return read_completed_loads(spark, table, "manifest")


def read_completed_loads(
    spark: SparkSession, table: str, dataset: str = "runs"
) -> DataFrame:
    """Read the ``runs``, ``quarantine`` or ``manifest`` dataset from all committed loads."""
    return spark.read.parquet(
        *(f"{commit.path}/{dataset}" for commit in tables.list_commits(spark, table))
    )
