"""Parse runs from raw CSV text, where each file has its own header and column order."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.functions.columns import any_of, quoted, named_struct
from binwright.schema import EXPORT_COLUMNS, MEASURE_COLUMNS, NAME_COLUMNS, RUN_COLUMNS
from binwright.sources import extras

# Strings that spreadsheets and data tools write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
LARGE_FILE_LINES = 10_000

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'
_DECIMAL_PATTERN = r"\A[ \t]*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[ \t]*\z"


@cache
def null_if_token(name: str) -> Column:
    """Replace ``NULL_TOKENS`` values in a string column with null."""
    field = F.col(quoted(name))
    return F.when(~field.isin(*NULL_TOKENS), field)


def field_count(record: Column) -> Column:
    """Count the fields in a raw CSV record."""
    return F.array_size(_split_fields(record))


def open_files(files: DataFrame) -> DataFrame:
    """Split the ``body`` of CSV files into ``csv_header`` and data ``lines``; both are null for other formats."""
    all_lines = F.when(
        F.col("file_format") == "csv", F.array_remove(F.split("body", r"\r?\n"), "")
    )
    lines = F.col("lines")
    return files.withColumn("lines", all_lines).withColumns(
        {
            "csv_header": F.transform(_split_fields(F.get(lines, 0)), _unquote),
            "csv_has_records": F.coalesce(F.size(lines) > 1, F.lit(False)),
            "lines": F.slice(lines, 2, F.size(lines)),
        }
    )


def records(parsed_files: DataFrame) -> DataFrame:
    """Return one row per record in the valid files, with its ``extras``; ``problem`` is null for valid records."""
    fields, record = F.col("fields"), F.col("record")
    raw_values = {
        name: _unquote(F.get(fields, F.col("places")[index]))
        for index, name in enumerate(RUN_COLUMNS)
    }
    error_reason = (
        F.when(
            F.octet_length(F.array_join(fields, ",")) < F.octet_length(record),
            "unclosed_quote",
        )
        .when(F.size(fields) > F.col("width"), "surplus_fields")
        .when(
            any_of(~F.col(name).rlike(_DECIMAL_PATTERN) for name in MEASURE_COLUMNS),
            "not_a_number",
        )
    )

    def build_extra_entry(extra_column: Column) -> Column:
        value = _unquote(F.get(fields, extra_column["place"]))
        return named_struct(
            key=extra_column["key"], value=F.when(~value.isin(*NULL_TOKENS), value)
        )

    return (
        _explode_lines(parsed_files)
        .withColumn("fields", _split_fields(record))
        .withColumns(raw_values)
        .withColumns({name: null_if_token(name) for name in RUN_COLUMNS})
        .select(
            "file_path",
            (F.col("index") + 1).cast("string").alias("row_label"),
            F.lit("lines").alias("layout"),
            *NAME_COLUMNS,
            *(F.col(name).try_cast("double").alias(name) for name in MEASURE_COLUMNS),
            error_reason.alias("problem"),
            record,
            extras.from_entries(F.transform("extra_places", build_extra_entry)),
        )
    )


def _explode_lines(parsed_files: DataFrame) -> DataFrame:
    """Explode files into one row per ``record``, with the file's column indices in ``places``.

    Records from large files are repartitioned across the cluster before parsing.
    """
    column_indices = F.array(
        *(
            F.array_position("csv_header", name).cast("int") - 1
            for name in EXPORT_COLUMNS
        )
    )
    indexed_header = F.transform(
        "csv_header", lambda name, index: named_struct(key=name, place=index)
    )
    layout = {
        "places": column_indices,
        "extra_places": F.filter(
            indexed_header, lambda column: ~column["key"].isin(*EXPORT_COLUMNS)
        ),
        "width": F.size("csv_header"),
    }
    files = parsed_files.withColumns(layout)
    is_large = F.size("lines") > LARGE_FILE_LINES
    small_file_rows, large_file_rows = (
        files.filter(condition).select(
            "file_path", *layout, F.posexplode("lines").alias("index", "record")
        )
        for condition in (~is_large, is_large)
    )
    return small_file_rows.unionByName(
        large_file_rows.repartition("file_path", "index")
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes and stopping at the first unclosed quote."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf"\G,({_FIELD_PATTERN})")
    )
    return F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ","))


def _unquote(field: Column) -> Column:
    inner, suffix = (
        F.regexp_extract(field, f"(?s){_QUOTED_PATTERN}(.*)", group) for group in (1, 2)
    )
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(inner, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
