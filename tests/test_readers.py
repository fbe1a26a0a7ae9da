"""Tests for reading runs from a path and exporting them."""

import csv
import gzip
import json

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from binwright.jobs import ingest
from binwright.operators.cleaning import clean_runs
from binwright.operators.validation import cast_run_columns
from binwright.schema import EXPORT_COLUMNS
from binwright.sources import readers
from tests import samples
from tests.samples import run
from tests.support import (
    physical_plan,
    collect_dicts,
    make_runs_df,
    collect_sorted_tuples,
)

EDGE_CASE_RUNS = [
    run(" 007\t", 'a, "b" \\ é', 1e-7, 2.0**53, -0.3, 0.1 + 0.2, None),
    run("#1", "line\nbreak", total=float("inf")),
    run(None, "x" * 5000),
    (None,) * 8,
]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_exports_round_trip(spark, tmp_path, file_format):
    runs_df = make_runs_df(spark, EDGE_CASE_RUNS)
    export_dir = readers.export_runs(runs_df, str(tmp_path / "runs"), file_format)
    assert collect_sorted_tuples(
        cast_run_columns(readers.read_runs(spark, export_dir, multiline=True))
    ) == collect_sorted_tuples(runs_df)


def test_conversion_avoids_shuffle_and_limits_rows_per_gzip_file(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_export_runs = readers.export_runs

    def capture_plan_and_export(runs_df, *args):
        plans.append(physical_plan(runs_df))
        return original_export_runs(runs_df, *args)

    monkeypatch.setattr(readers, "export_runs", capture_plan_and_export)
    monkeypatch.setattr(readers, "MAX_GZIP_FILE_ROWS", 10, raising=False)
    data_dir = samples.write(
        tmp_path, "coverage_runs", samples.table([run(total=n) for n in range(95)])
    )
    profiles = collect_dicts(
        ingest.convert_run_formats(spark, data_dir, tmp_path / "out")
    )
    assert ["Exchange" in plan for plan in plans] == [False] * 3
    assert {profile["row_count"] for profile in profiles} == {95}
    for file_format, parse in (
        ("csv", csv.DictReader),
        ("json", lambda lines: map(json.loads, lines)),
    ):
        paths = tmp_path.glob(f"out/runs_{file_format}/*.{file_format}/part-*")
        records_per_file = [
            list(parse(gzip.decompress(path.read_bytes()).decode().splitlines()))
            for path in paths
        ]
        assert max(map(len, records_per_file)) == 10
        assert sorted(
            float(record["Total"]) for records in records_per_file for record in records
        ) == list(range(95))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_compressed_exports_round_trip(spark, tmp_path, file_format):
    runs_df = make_runs_df(spark, EDGE_CASE_RUNS)
    export_dir = readers.export_runs(
        runs_df, str(tmp_path / "runs"), file_format, gzip_text=True
    )
    assert collect_sorted_tuples(
        cast_run_columns(readers.read_runs(spark, export_dir, multiline=True))
    ) == collect_sorted_tuples(runs_df)


@pytest.mark.parametrize("layout", ["records", "columns", "lines"])
def test_every_json_layout_is_recognized(spark, tmp_path, layout):
    runs = [run("A"), run("B", hits=None)]
    records = [dict(zip(EXPORT_COLUMNS, values, strict=True)) for values in runs]
    content_by_layout = {
        "records": json.dumps(records, indent=2),
        "columns": json.dumps(
            {
                name: dict(enumerate(record[name] for record in records))
                for name in EXPORT_COLUMNS
            }
        ),
        "lines": "\n".join(map(json.dumps, records)),
    }
    (tmp_path / "runs.JSON").write_text(content_by_layout[layout])
    assert (
        collect_sorted_tuples(
            cast_run_columns(readers.read_runs(spark, str(tmp_path / "runs.JSON")))
        )
        == runs
    )


def test_malformed_json_raises(spark, tmp_path):
    (tmp_path / "runs.json").write_text('[{"Seed": ')
    with pytest.raises(ValueError, match="unreadable"):
        readers.read_runs(spark, str(tmp_path / "runs.json"))


@pytest.mark.parametrize(
    "path", ["runs.txt", "runs.xlsx", "runs", "csv", "runs.csv/part"]
)
def test_unknown_file_extension_raises(spark, path):
    with pytest.raises(ValueError, match="Cannot tell the format"):
        readers.read_runs(spark, path)


def make_record(**extras) -> dict:
    return dict(zip(EXPORT_COLUMNS, run(), strict=True)) | extras


@pytest.mark.parametrize(
    "name", ["runs.csv", "lines.jsonl", "records.json", "columns.json", "runs.parquet"]
)
def test_deduplication_considers_extra_columns_in_every_format(spark, tmp_path, name):
    records = [
        make_record(**{"test.name": test_name})
        for test_name in ("smoke", "smoke", "burst", None)
    ]
    pyarrow.csv.write_csv(pa.Table.from_pylist(records), tmp_path / "runs.csv")
    pq.write_table(pa.Table.from_pylist(records), tmp_path / "runs.parquet")
    (tmp_path / "lines.jsonl").write_text("\n".join(map(json.dumps, records)))
    (tmp_path / "records.json").write_text(json.dumps(records))
    values_by_column = {
        key: dict(enumerate(record[key] for record in records)) for key in records[0]
    }
    (tmp_path / "columns.json").write_text(json.dumps(values_by_column))
    cleaned_df = clean_runs(readers.read_runs(spark, str(tmp_path / name)))
    assert collect_sorted_tuples(cleaned_df) == [
        (*run(), test_name) for test_name in (None, "burst", "smoke")
    ]


def test_json_layout_is_detected_per_file_regardless_of_first_record_size(
    spark, tmp_path
):
    (tmp_path / "a b.json").write_text(
        f"{json.dumps(make_record(note='x' * 1_100_000))}\n\n{json.dumps(make_record())}\n"
    )
    (tmp_path / "b.json").write_text(
        json.dumps([make_record(note=[1.50, {"a": "7"}])], indent=1).replace(
            "1.5", "1.50"
        )
    )
    (tmp_path / "c.json").write_text(json.dumps(make_record(note="alone")))
    notes = collect_sorted_tuples(
        readers.read_runs(spark, str(tmp_path), "json").select("note")
    )
    assert notes == [(None,), ('[1.50,{"a":"7"}]',), ("alone",), ("x" * 1_100_000,)]


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "overlong", ["S,B,1,000,2000,0.1,0.2,1,5", "S,B,1,2,0.1,0.2,1,5,"]
)
def test_csv_reader_pads_missing_fields_and_raises_on_extra_fields(
    spark, tmp_path, overlong, multiline
):
    content = f'{",".join(EXPORT_COLUMNS)}\nS,"a,b,c,d,e,f,g,h",1\n'
    (tmp_path / "short.csv").write_text(content)
    (tmp_path / "long.csv").write_text(content + overlong)
    padded_df = readers.read_runs(
        spark, str(tmp_path / "short.csv"), multiline=multiline
    )
    assert collect_sorted_tuples(padded_df) == [
        ("S", "a,b,c,d,e,f,g,h", "1", *[None] * 5)
    ]
    with pytest.raises(SparkRuntimeException, match="more fields than its header"):
        readers.read_runs(
            spark, str(tmp_path / "long.csv"), multiline=multiline
        ).select("Seed").collect()
