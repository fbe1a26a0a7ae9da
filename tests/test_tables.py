"""Tests for table storage: atomic writes, idempotent batch replay and compaction."""

import json
from datetime import date

import pytest
from binwright.plans.staging import create_local_dataframe
from binwright.sources import filesystem, tables
from tests.support import collect_sorted_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_dataframe(spark, rows, "key string, value int")


def test_failed_publish_preserves_current_version(spark, tmp_path, pairs):
    table_path = str(tmp_path / "table")
    first_version_path = tables.publish(pairs(("a", 1)), table_path)
    with pytest.raises(Exception, match="stopped"):
        tables.publish(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"),
            table_path,
        )
    assert collect_sorted_tuples(tables.read_published(spark, table_path)) == [("a", 1)]
    tables.publish(pairs(("b", 2)), table_path)
    assert collect_sorted_tuples(tables.read_published(spark, table_path)) == [("b", 2)]
    current_version_path = (
        tmp_path
        / "table"
        / (tmp_path / "table" / tables.CURRENT_VERSION_FILE).read_text()
    )
    assert collect_sorted_tuples(spark.read.parquet(str(current_version_path))) == [
        ("b", 2)
    ]
    (failed_version_path,) = set((tmp_path / "table").glob("00000001-*")) - {
        current_version_path
    }
    assert tables.superseded(spark, table_path) == [
        f"file:{first_version_path}",
        f"file:{failed_version_path}",
    ]


def test_interrupted_json_write_preserves_previous_report(
    spark, tmp_path, pairs, monkeypatch
):
    def fail_after_partial_write(
        session, path, content, original_write=filesystem.write_text
    ):
        original_write(session, path, content[:5])
        raise ConnectionError

    for value in (1, 2):
        tables.write_json_report(pairs(("a", value)), str(tmp_path / "report.json"))
    monkeypatch.setattr(filesystem, "write_text", fail_after_partial_write)
    with pytest.raises(ConnectionError):
        tables.write_json_report(pairs(("a", 3)), str(tmp_path / "report.json"))
    assert json.loads(filesystem.read_text(spark, str(tmp_path / "report.json"))) == {
        "key": "a",
        "value": 2,
    }


def test_reading_unpublished_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        tables.read_published(spark, str(tmp_path))


def test_append_is_idempotent_on_batch_replay(spark, tmp_path, pairs):
    for batch_id in (0, 1, 1, 0):
        tables.AppendTable(spark, str(tmp_path), pairs().schema).apply(
            batch_id, pairs(("a", batch_id))
        )
    assert collect_sorted_tuples(
        tables.AppendTable(spark, str(tmp_path), pairs().schema).read()
    ) == [("a", 0), ("a", 1)]
    assert tables.superseded(spark, str(tmp_path)) == []


def test_upsert_keeps_latest_row_per_key_after_replay_and_compaction(
    spark, tmp_path, pairs
):
    def open_table():
        return tables.UpsertTable(
            spark, str(tmp_path), pairs().schema, ["key"], max_changes=1
        )

    for batch_id in (0, 1, 1, 2, 3, 0):
        open_table().apply(
            batch_id, pairs(("shared", batch_id), (f"own{batch_id}", None))
        )
    assert [part.kind for part in open_table().parts] == [
        "changes",
        "changes",
        "changes",
        "full",
        "changes",
    ]
    assert tables.superseded(spark, str(tmp_path)) == [
        part.path for part in open_table().parts[:3]
    ]
    assert collect_sorted_tuples(open_table().read()) == [
        *((f"own{batch_id}", None) for batch_id in range(4)),
        ("shared", 3),
    ]


def test_small_batches_are_compacted_without_full_table_rewrite(spark, tmp_path, pairs):
    table = tables.UpsertTable(
        spark, str(tmp_path), pairs().schema, ["key"], max_changes=2
    )
    table.apply(0, spark.range(20_000).selectExpr("string(id) AS key", "0 AS value"))
    for batch_id in range(1, 6):
        table.apply(batch_id, pairs(("7", batch_id), (f"new{batch_id}", batch_id)))
    assert [part.kind for part in table.parts if part.kind != "changes"] == [
        "since1",
        "since1",
    ]
    assert tables.superseded(spark, str(tmp_path)) == [
        f"file:{part.path}" for part in table.parts[1:-1]
    ]
    assert collect_sorted_tuples(table.read().filter("value > 0")) == [
        ("7", 5),
        *((f"new{n}", n) for n in range(1, 6)),
    ]
    assert collect_sorted_tuples(table.read(before=3).filter("key = '7'")) == [("7", 2)]
    assert table.read().count() == 20_005
