"""Tests that ingestion of delivered files matches the per-file reference parser."""

import json
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from binwright.jobs import ingest
from binwright.operators.validation import UnusableRunsError
from binwright.schema import EXPORT_COLUMNS, RUN_COLUMNS
from binwright.sources import deliveries, tables
from tests import plain_files, samples
from tests.support import collect_dicts, collect_sorted_tuples

HEADER = ",".join(EXPORT_COLUMNS)
RECORD = dict(zip(EXPORT_COLUMNS, samples.run(), strict=True))
JSON_FIELDS = json.dumps(RECORD)[1:-1]

# Synthetic files that are deliberately malformed or cover edge cases.
EDGE_CASE_FILES = {
    "odd/mixed.CSV": "\r\n".join(
        [
            f"\N{BYTE ORDER MARK}{HEADER}",
            '007," a,""b"" ",1e2,.5,+1.,-0.3,"NA",#N/A N/A',
            "",
            "short,B,1",
            "long,B,1,2,3,4,5,6,",
            'open,"B,1,2,3,4,5,6',
            "word,B,many,2,3,4,5,6",
            "suffixed,B,1d,2,3,4,5,6",
            "endless,B,Infinity,2,3,4,5,6",
            'in"side,None,1,2,3,4,5,6',
            HEADER,
            " ",
        ]
    ),
    "odd/turned around.v2.csv": f'"Extra",{",".join(reversed(EXPORT_COLUMNS))}\n'
    + "x,6,5,0.4,0.3,2,9,B,S\n" * 3,
    "odd/header_only.csv": f"{HEADER}\n\n",
    "odd/lower.csv": f"{HEADER.lower()}\nS,B,1,2,3,4,5,6",
    "odd/blank.csv": " \n\t\N{NO-BREAK SPACE}",
    "odd/nothing.json": "",
    "odd/csv": f"{HEADER}\nS,B,1,2,3,4,5,6",
    "odd/sheet.xlsx": "PK",
    "odd/records.json": f'[{{{JSON_FIELDS}}},\n{{"Seed": 1.50, "Bin_Name": "\\u00e9\\"|", "Extra": [1, {{"a": 2}}]}},'
    '{"Hits": "12"}, {"Hits": true}, {"Total": [1]}, {}, {"Seed": 12345678901234567890, "Bin_Name": "nan"}]',
    "odd/columns.Json": json.dumps(
        {name: {"0": value} for name, value in RECORD.items()}
        | {"Hits": {"0": None, "r 1": 2e-3, "7": "x"}, "Extra": {"unused": 1}},
        indent=1,
    ),
    "odd/no_cells.json": json.dumps({name: {} for name in EXPORT_COLUMNS}),
    "odd/no_items.json": "[]",
    "odd/no_keys.json": "{}",
    "odd/cut.json": f"[{{{JSON_FIELDS}}}, {{",
    "odd/trailing.json": f"[{{{JSON_FIELDS}}}] and more",
    "odd/two_documents.json": f"[{{{JSON_FIELDS}}}]\n[{{{JSON_FIELDS}}}]",
    "odd/flat.json": f"{{{JSON_FIELDS}}}",
    "odd/null_item.json": f"[{{{JSON_FIELDS}}}, null]",
    "odd/scalars.json": "[1, 2]",
    "odd/constant.json": f'[{{{JSON_FIELDS}}}, {{"Hits": NaN}}]',
}


def write_files(directory, files: dict[str, str]) -> str:
    return samples.write(
        directory,
        "run_files",
        pa.table({"file_path": list(files), "file_text": list(files.values())}),
    )


@pytest.fixture(scope="module")
def files(data_root) -> dict[str, str]:
    sample_files = pq.read_table(data_root / "sf0.01" / "run_files.parquet").to_pydict()
    return (
        dict(zip(sample_files["file_path"], sample_files["file_text"], strict=True))
        | EDGE_CASE_FILES
    )


@pytest.fixture(scope="module")
def data_dir(files, tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("files"), files)


@pytest.fixture(scope="module")
def expected(files) -> dict[str, plain_files.ParsedFile]:
    return {path: plain_files.parse(path, content) for path, content in files.items()}


def expected_records(
    parsed_files, suffix: str = ""
) -> dict[tuple[str, str], tuple | None]:
    matching_files = {
        path: parsed
        for path, parsed in parsed_files.items()
        if path.lower().endswith(suffix)
    }
    return {
        (path, label): values
        for path, parsed in matching_files.items()
        for label, values in parsed.records.items()
    }


def test_load_reports_file_status_and_quarantines_invalid_data(
    spark, data_dir, expected, tmp_path
):
    manifest = collect_dicts(
        ingest.load_run_files(spark, data_dir, str(tmp_path)).drop("file_format")
    )
    assert {row.pop("file_path"): tuple(row.values()) for row in manifest} == {
        path: (
            status,
            list(missing),
            sum(map(bool, records.values())),
            list(records.values()).count(None),
        )
        for path, (status, missing, records) in expected.items()
    }
    records = expected_records(expected)
    loaded_df = deliveries.read_completed_loads(spark, f"{tmp_path}/loaded_runs")
    assert Counter(collect_sorted_tuples(loaded_df)) == Counter(
        (*values, path) for (path, _), values in records.items() if values
    )
    quarantined_rows = collect_dicts(
        deliveries.read_completed_loads(spark, f"{tmp_path}/loaded_runs", "quarantine")
    )
    reasons = {
        (row["file_path"], row["row_label"]): row["reason"] for row in quarantined_rows
    }
    rejected_files = {
        (path, None) for path, parsed in expected.items() if parsed.status != "ok"
    }
    assert set(reasons) == rejected_files | {
        key for key, values in records.items() if values is None
    }
    assert [reasons["odd/mixed.CSV", label] for label in "345"] == [
        "surplus_fields",
        "unclosed_quote",
        "not_a_number",
    ]


def test_files_are_validated_independently(spark, data_dir, expected):
    expected_rows = []
    for path, parsed in expected.items():
        runs = list(filter(None, parsed.records.values()))
        counts = Counter(
            finding for values in runs for finding in expected_findings(values)
        )
        counts["duplicate_rows", "*"] = len(runs) - len(set(runs))
        row_count = len(runs)
        expected_rows += [
            (path, *check, n, row_count, (2000 * n + row_count) // (2 * row_count) / 10)
            for check, n in counts.items()
            if n
        ]
    assert collect_sorted_tuples(ingest.validate_run_files(spark, data_dir)) == sorted(
        expected_rows
    )


def expected_findings(values: tuple) -> list[tuple[str, str]]:
    run = dict(zip(RUN_COLUMNS, values, strict=True))
    non_null = {name: value for name, value in run.items() if value is not None}
    findings = [("missing", name) for name in run if name not in non_null]
    findings += [
        ("out_of_range", name)
        for name in non_null
        if name.startswith("coverage") and not 0 <= non_null[name] <= 1
    ]
    findings += [
        ("negative", name)
        for name in ("bin_weight", "hits")
        if non_null.get(name, 0) < 0
    ]
    if non_null.get("times_executed", 1) <= 0:
        findings.append(("not_positive", "times_executed"))
    if {"hits", "times_executed"} <= set(non_null) and non_null["hits"] > non_null[
        "times_executed"
    ]:
        findings.append(("above_executions", "hits"))
    return findings


def test_files_are_loaded_exactly_once_across_restarts(spark, tmp_path, monkeypatch):
    contents = {
        f"{name}.csv": f"{HEADER}\n{name},B,1,2,0.3,0.4,5,6"
        for name in ("first", "second")
    }
    ingest.load_run_files(
        spark,
        write_files(tmp_path / "1", {"first.csv": contents["first.csv"]}),
        str(tmp_path),
    )
    all_files_dir = write_files(tmp_path / "2", contents)
    with monkeypatch.context() as skip_commit_patch:
        skip_commit_patch.setattr(tables, "mark_finished", lambda session, folder: None)
        assert ingest.load_run_files(spark, all_files_dir, str(tmp_path)).count() == 1
    assert ingest.load_run_files(spark, all_files_dir, str(tmp_path)).count() == 2
    loaded_df = deliveries.read_completed_loads(spark, f"{tmp_path}/loaded_runs")
    assert collect_sorted_tuples(loaded_df.select("seed")) == [("first",), ("second",)]
