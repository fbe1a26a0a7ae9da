"""Jobs that ingest, validate and export run files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwright.jobs.folders import (
    read_input_table,
    job,
    output_path,
    read_validated_runs,
)
from binwright.operators import audits, validation
from binwright.plans.staging import run_concurrently
from binwright.schema import NAME_COLUMNS, RUN_COLUMNS
from binwright.sources import deliveries, readers, tables


@job
def load_run_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV and JSON files into a single typed table and return the load status of each file.

    Rejected files and invalid records are quarantined with a reason. Previously loaded files are skipped.
    """
    return deliveries.load(
        read_input_table(spark, data_dir, "run_files"),
        output_path(spark, output_dir, "loaded_runs"),
    )


@job
def read_csv_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read valid records from the input CSV files, matching columns by header, and quarantine invalid records."""
    runs_df = _read_format(spark, data_dir, "csv", output_dir)
    return runs_df.selectExpr(
        "file_path", "bigint(row_label) AS record_no", *RUN_COLUMNS
    )


@job
def read_json_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read valid records from the input JSON files, in either supported layout, and quarantine invalid records."""
    return _read_format(spark, data_dir, "json", output_dir)


@job
def validate_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation warnings for each accepted file as feedback for its producer."""
    delivery = deliveries.parse(
        deliveries.with_format(read_input_table(spark, data_dir, "run_files"))
    )
    warnings_df = validation.summarize_warnings(
        delivery.runs.select("file_path", *RUN_COLUMNS), by=["file_path"]
    )
    return warnings_df.withColumnRenamed("row_count", "file_rows")


@job
def convert_run_formats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gzip_text: bool = True,
) -> DataFrame:
    """Export the history as CSV, JSON Lines and Parquet, then reload and profile each to check for data loss.

    If ``gzip_text`` is false, the CSV and JSON files are uncompressed and take several times as much space.
    """
    runs_df = validation.cast_run_columns(read_validated_runs(spark, data_dir))
    # Multiline CSV files are not splittable, so enable multiline only if a name contains a line break.
    multiline = not runs_df.filter(
        F.concat_ws("", *NAME_COLUMNS).rlike(r"[\r\n]")
    ).isEmpty()

    def profile_round_trip(file_format: str) -> DataFrame:
        table_path = output_path(spark, output_dir, f"runs_{file_format}")
        export_dir = readers.export_runs(runs_df, table_path, file_format, gzip_text)
        profile_df = audits.profile_columns(
            readers.read_runs(spark, export_dir, multiline=multiline)
        )
        return profile_df.select(F.lit(file_format).alias("file_format"), "*")

    profile_dfs = run_concurrently(
        spark, *(partial(profile_round_trip, fmt) for fmt in ("csv", "json", "parquet"))
    )
    return reduce(DataFrame.unionByName, profile_dfs)


def _read_format(
    spark: SparkSession, data_dir: str, file_format: str, output_dir: str | None
) -> DataFrame:
    files_df = deliveries.with_format(read_input_table(spark, data_dir, "run_files"))
    delivery = deliveries.parse(
        files_df.filter(F.col("file_format") == file_format), [file_format]
    )
    tables.publish(
        delivery.quarantine, output_path(spark, output_dir, f"{file_format}_quarantine")
    )
    return delivery.runs
