"""Standard-library reference parser for individual run files, used to verify the Spark readers."""

import csv
import json
import re
from typing import NamedTuple

from binwright.schema import EXPORT_COLUMNS
from binwright.sources.csv_text import NULL_TOKENS

DECIMAL_PATTERN = re.compile(
    r"[ \t]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t]*", re.ASCII
)


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


class ParsedFile(NamedTuple):
    """Parse result. ``records`` maps each row label to its eight values, or to None if the record is malformed."""

    status: str
    missing: tuple[str, ...] = ()
    records: dict[str, tuple | None] = {}


class Record(tuple):
    """The eight required column values, with non-null extra columns stored by name in ``extras``."""

    def __new__(cls, values, fields: dict):
        record = super().__new__(cls, values)
        serialized = {
            name: value if isinstance(value, str) else json.dumps(value)
            for name, value in fields.items()
        }
        record.extras = {
            name: serialized[name]
            for name in fields
            if name not in EXPORT_COLUMNS and fields[name] is not None
        }
        return record


def parse(path: str, content: str) -> ParsedFile:
    parser = {"csv": _parse_csv, "json": _parse_json}.get(
        path.lower().rpartition(".")[2] if "." in path else None
    )
    if parser is None:
        return ParsedFile("unsupported")
    content = content.removeprefix("\N{BYTE ORDER MARK}")
    header, records = parser(content) if content.strip() else (None, {})
    if header is None:
        return ParsedFile("unreadable")
    if missing := tuple(name for name in EXPORT_COLUMNS if name not in header):
        return ParsedFile("missing_columns", missing)
    return ParsedFile("ok", records=records) if records else ParsedFile("empty")


def _parse_csv(content: str):
    header_line, *lines = filter(None, re.split(r"\r?\n", content))
    header = next(csv.reader([header_line]))
    return header, {
        str(row_number): _parse_csv_record(header, line)
        for row_number, line in enumerate(lines, start=1)
    }


def _parse_csv_record(header: list[str], line: str) -> tuple | None:
    fields, *remaining_rows = csv.reader([line, "end"])
    if not remaining_rows or len(fields) > len(header):
        return None
    row = dict(zip(header, fields, strict=False))
    seed, bin_name, *measures = (
        None if row.get(name, "") in NULL_TOKENS else row[name]
        for name in EXPORT_COLUMNS
    )
    if not all(value is None or DECIMAL_PATTERN.fullmatch(value) for value in measures):
        return None
    non_null_fields = {
        name: field for name, field in row.items() if field not in NULL_TOKENS
    }
    return Record(
        (seed, bin_name, *(value and float(value) for value in measures)),
        non_null_fields,
    )


def _parse_json(content: str):
    try:
        document = json.loads(
            content,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        return None, {}
    if isinstance(document, list) and all(
        isinstance(record, dict) for record in document
    ):
        header = {key for record in document for key in record}
        return header, {
            str(index): _parse_json_record(record)
            for index, record in enumerate(document)
        }
    if isinstance(document, dict) and all(
        isinstance(cells, dict) for cells in document.values()
    ):
        labels = {label for name in EXPORT_COLUMNS for label in document.get(name, {})}
        rows = {
            label: {name: cells.get(label) for name, cells in document.items()}
            for label in labels
        }
        return set(document), {
            label: _parse_json_record(row) for label, row in rows.items()
        }
    return None, {}


def _parse_json_record(record: dict) -> tuple | None:
    seed, bin_name, *measures = map(record.get, EXPORT_COLUMNS)
    if not all(value is None or isinstance(value, RawJsonNumber) for value in measures):
        return None
    return Record(
        (seed, bin_name, *(value and float(value) for value in measures)), record
    )
