"""Parse runs from raw JSON text: either an array of records or ``{column: {row label: value}}``.

``from_json`` neither distinguishes ``12`` from ``"12"`` nor preserves the digits of ``1.50``, and both
matter here. Strings and numbers are therefore marked with a pipe before parsing: the string ``"abc"``
becomes ``"|abc"`` and the number ``1.50`` becomes ``"1.50|"``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.functions.columns import any_of, named_struct
from binwright.schema import EXPORT_COLUMNS, MEASURE_COLUMNS, NAME_COLUMNS, RUN_COLUMNS
from binwright.sources import extras

LARGE_FILE_RECORDS = 10_000

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_PATTERN = r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?!\s*+:)"
_MARKED_SCALAR_PATTERN = r'(")\|((?:[^"\\]++|\\.)*+")|"([^"|]++)\|"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MARKED_KEYS = dict(
    zip(RUN_COLUMNS, (f"|{name}" for name in EXPORT_COLUMNS), strict=True)
)


def open_files(files: DataFrame) -> DataFrame:
    """Parse the ``body`` of JSON files into ``by_record`` or ``by_column``; ``json_header`` is null if neither fits."""
    marked = F.when(
        F.col("file_format") == "json",
        F.regexp_replace("body", f"{_STRING_PATTERN}|{_NUMBER_PATTERN}", '"$2|$1"'),
    )
    parsed = files.withColumn("marked", marked).withColumns(
        {
            "arrays": _parse_with_sentinel(
                "[", "array<map<string,string>>", '[{"end":null}]'
            ),
            "objects": _parse_with_sentinel(
                "{", "map<string,map<string,string>>", '{"end":null}'
            ),
        }
    )
    json_array = F.get("arrays", 0)
    json_object = F.get("objects", 0)
    has_array_sentinel = (F.size("arrays") == 2) & F.map_contains_key(
        F.get(F.get("arrays", 1), 0), "end"
    )
    has_object_sentinel = (F.size("objects") == 2) & F.map_contains_key(
        F.get("objects", 1), "end"
    )
    documents = parsed.select(
        *files.columns,
        F.when(
            has_array_sentinel & F.forall(json_array, F.isnotnull), json_array
        ).alias("by_record"),
        F.when(
            has_object_sentinel & F.forall(F.map_values(json_object), F.isnotnull),
            json_object,
        ).alias("by_column"),
    )
    keys = F.coalesce(
        F.array_distinct(F.flatten(F.transform("by_record", F.map_keys))),
        F.map_keys("by_column"),
    )
    containers = [
        F.col("by_record"),
        *(F.col("by_column")[key] for key in _MARKED_KEYS.values()),
    ]
    return documents.withColumns(
        {
            "json_header": F.transform(keys, _strip_marker),
            "json_has_records": F.coalesce(
                any_of(F.size(container) > 0 for container in containers), F.lit(False)
            ),
        }
    )


def records(parsed_files: DataFrame) -> DataFrame:
    """Return one row per record in the valid files, with its ``extras``; ``problem`` is null for valid records."""
    values = {name: _strip_marker(F.col(name)) for name in RUN_COLUMNS}
    not_numeric = any_of(
        F.col(name).startswith("|") | ~F.col(name).endswith("|")
        for name in MEASURE_COLUMNS
    )
    marked_records = _parse_array_records(parsed_files).unionByName(
        _parse_columnar_records(parsed_files)
    )
    return marked_records.select(
        "file_path",
        "row_label",
        "layout",
        *(values[name].alias(name) for name in NAME_COLUMNS),
        *(values[name].try_cast("double").alias(name) for name in MEASURE_COLUMNS),
        F.when(not_numeric, "not_a_number").alias("problem"),
        F.to_json(named_struct(**values)).alias("record"),
        extras.from_entries(F.transform("extra_cells", _extra_entry)),
    )


def _parse_with_sentinel(opening_bracket: str, schema: str, sentinel: str) -> Column:
    """Parse marked text that starts with ``opening_bracket`` as the array ``[document, sentinel]``.

    Spark ignores trailing content after a JSON document. Here it shows up as a missing sentinel.
    """
    marked = F.col("marked")
    parsed = F.from_json(
        F.concat(F.lit("["), marked, F.lit(f",{sentinel}]")),
        f"array<{schema}>",
        _STRICT_JSON_OPTIONS,
    )
    return F.when(marked.rlike(rf"\A\s*+\{opening_bracket}"), parsed)


def _strip_marker(value: Column) -> Column:
    return F.when(value.startswith("|"), F.substr(value, F.lit(2))).otherwise(
        F.rtrim(value, F.lit("|"))
    )


def _extra_entry(cell: Column) -> Column:
    """Return a cell's key and value as unmarked strings. Nested JSON keeps its digits and quotes, but not whitespace."""
    value = cell["value"]
    nested_json = F.when(
        value.rlike(r"\A[\[{]"),
        F.regexp_replace(value, _MARKED_SCALAR_PATTERN, "$1$2$3"),
    )
    return named_struct(
        key=_strip_marker(cell["key"]),
        value=F.coalesce(nested_json, _strip_marker(value)),
    )


def _parse_array_records(parsed_files: DataFrame) -> DataFrame:
    is_large = F.size("by_record") > LARGE_FILE_RECORDS
    small_file_rows, large_file_rows = (
        parsed_files.filter(condition).select(
            "file_path", F.posexplode("by_record").alias("index", "item")
        )
        for condition in (~is_large, is_large)
    )
    return small_file_rows.unionByName(
        large_file_rows.repartition("file_path", "index")
    ).select(
        "file_path",
        F.col("index").cast("string").alias("row_label"),
        F.lit("records").alias("layout"),
        *(F.col("item")[key].alias(name) for name, key in _MARKED_KEYS.items()),
        F.filter(
            F.map_entries("item"),
            lambda cell: ~cell["key"].isin(*_MARKED_KEYS.values()),
        ).alias("extra_cells"),
    )


def _parse_columnar_records(parsed_files: DataFrame) -> DataFrame:
    is_required = F.col("key").isin(*_MARKED_KEYS.values())
    return (
        parsed_files.select("file_path", F.explode("by_column").alias("key", "cells"))
        .select("file_path", "key", F.explode("cells").alias("label", "value"))
        .groupBy("file_path", _strip_marker(F.col("label")).alias("row_label"))
        .agg(
            F.lit("columns").alias("layout"),
            *(
                F.max(F.when(F.col("key") == key, F.col("value"))).alias(name)
                for name, key in _MARKED_KEYS.items()
            ),
            F.collect_list(F.when(~is_required, F.struct("key", "value"))).alias(
                "extra_cells"
            ),
            F.bool_or(is_required).alias("is_record"),
        )
        .filter("is_record")
        .drop("is_record")
    )
