"""Read and export a runs table, inferring the file format from the path's extension."""

from pathlib import PurePosixPath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from binwright.functions.columns import quoted
from binwright.schema import EXPORT_COLUMNS, RUN_COLUMNS
from binwright.sources import deliveries, extras, filesystem, tables
from binwright.sources.csv_text import field_count, null_if_token

# Gzip files are not splittable, so cap each file at what a single task should read.
MAX_GZIP_FILE_ROWS = 500_000

_FORMAT_BY_SUFFIX = {
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
    "parquet": "parquet",
}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    "csv": _CSV_DIALECT,
    "json": {"ignoreNullFields": "false"},
    "parquet": {},
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def infer_format(path: str) -> str:
    """Infer the file format from a path's extension, ignoring case."""
    suffix = PurePosixPath(path).suffix.removeprefix(".").lower()
    if suffix not in _FORMAT_BY_SUFFIX:
        raise ValueError(
            f"Cannot tell the format of {path!r}; use one of: {', '.join(_FORMAT_BY_SUFFIX)}."
        )
    return _FORMAT_BY_SUFFIX[suffix]


def read_runs(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read raw runs, including extra columns, from a file, directory or glob. All files must have the same columns.

    CSV and JSON name columns are read as strings to preserve every digit. Non-numeric measures and CSV records with
    more fields than the header are errors. Use ``deliveries`` for files that differ in schema or may be malformed.
    Set ``multiline`` if quoted CSV fields can contain line breaks; each file is then read by a single task.
    """
    match infer_format(f"runs.{file_format}" if file_format else path):
        case "csv":
            return _read_csv(spark, path, multiline)
        case "json":
            return _read_json(spark, path)
        case _:
            return spark.read.parquet(path)


def export_runs(
    runs: DataFrame, table: str, file_format: str, gzip_text: bool = False
) -> str:
    """Publish typed runs as CSV, JSON Lines or Parquet, and return a directory that ``read_runs`` can load.

    ``gzip_text`` compresses CSV and JSON output; Parquet is already compressed.
    """
    file_format = infer_format(f"runs.{file_format}")
    options = dict(_WRITE_OPTIONS[file_format])
    if gzip_text and file_format != "parquet":
        options |= _FAST_GZIP_OPTIONS | {"maxRecordsPerFile": str(MAX_GZIP_FILE_ROWS)}
    export_df = runs.withColumnsRenamed(
        dict(zip(RUN_COLUMNS, EXPORT_COLUMNS, strict=True))
    )
    return tables.publish(export_df, table, file_format, **options)


def _read_csv(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    """Read CSV, padding short records with nulls and failing on extra fields. Spark flags both as corrupt records."""
    reader = spark.read.options(
        **_CSV_DIALECT, multiLine=multiline, enforceSchema=False
    )
    header = reader.csv(path).columns
    schema = StructType(
        [StructField(name, StringType()) for name in (*header, "_irregular")]
    )
    raw_df = reader.csv(path, schema, columnNameOfCorruptRecord="_irregular")
    # Reference every field to prevent column pruning, which would stop Spark from detecting extra fields.
    fields = F.concat_ws(",", *map(quoted, header))
    extra_fields_error = F.raise_error(
        F.concat(F.lit(f"A record in {path} has more fields than its header: "), fields)
    )
    validated_df = raw_df.filter(
        F.when(
            field_count(F.col("_irregular")) > len(header), extra_fields_error
        ).otherwise(True)
    )
    return validated_df.select(*(null_if_token(name).alias(name) for name in header))


def _read_json(spark: SparkSession, path: str) -> DataFrame:
    jsonl_paths, document_paths = _split_json_files_by_layout(spark, path)
    if not jsonl_paths:
        return _read_json_documents(spark, document_paths or path)
    runs = spark.read.json(
        jsonl_paths if document_paths else path,
        primitivesAsString=True,
        mode="FAILFAST",
    )
    return (
        runs.unionByName(
            _read_json_documents(spark, document_paths), allowMissingColumns=True
        )
        if document_paths
        else runs
    )


def _split_json_files_by_layout(
    spark: SparkSession, path: str
) -> tuple[list[str], list[str]]:
    """Return the paths of JSON Lines files and of single-document JSON files, checking every line of each file.

    A multiline document never has an object on every line; a single-line document has only objects as its values.
    """
    line = F.btrim("value", F.lit(" \t\N{BYTE ORDER MARK}"))
    values = F.map_values(F.from_json(line, "map<string, struct<>>"))
    is_column_oriented = F.coalesce(
        (F.array_size(values) > 0) & F.forall(values, F.isnotnull), F.lit(False)
    )
    is_record = (
        line.startswith("{")
        & line.endswith("}")
        & ~(line.rlike(r"\}\s*+\}\z") & is_column_oriented)
    )
    files = (
        spark.read.text(path)
        .filter(line != "")
        .groupBy("_metadata.file_path")
        .agg(F.bool_and(is_record))
        .collect()
    )
    paths_by_layout = {True: [], False: []}
    for uri, is_jsonl in files:
        paths_by_layout[is_jsonl].append(filesystem.escape_glob(unquote(uri)))
    return paths_by_layout[True], paths_by_layout[False]


def _read_json_documents(spark: SparkSession, path: str | list[str]) -> DataFrame:
    files_df = deliveries.read_files(spark, path).withColumn(
        "file_format", F.lit("json")
    )
    parsed = deliveries.parse(files_df, ["json"], with_extras=True)
    if error := parsed.quarantine.filter("reason != 'empty'").first():
        raise ValueError(f"Cannot read runs from {error.file_path}: {error.reason}.")
    return extras.unpack_columns(parsed.runs)
