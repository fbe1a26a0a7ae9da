"""Tests that line deduplication keeps each common line in only one document."""

import duckdb
import pyarrow as pa
import pytest

from binwright.llm import queries
from binwright.llm.line_dedup import drop_common_lines
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, make_edge_case_documents
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_dicts,
    collect_sorted_tuples,
)

# A synthetic footer of exactly 40 characters (more than 40 bytes in UTF-8).
FOOTER = "Été à Paris: read our other fine stories"


def run_line_dedup(spark, rows: list[tuple]) -> list[tuple]:
    return collect_sorted_tuples(
        drop_common_lines(documents(spark, rows)).select(
            "doc_id", "text", "n_lines", "n_dropped"
        )
    )


def test_keeps_lines_below_length_or_document_frequency_threshold(spark):
    rows = [(doc_id, f"{FOOTER[:39]}    ") for doc_id in range(9)] + [
        (doc_id, f"{FOOTER}\n{FOOTER}") for doc_id in (11, 12, 13, 14, 14)
    ]
    assert [row[:2] for row in run_line_dedup(spark, rows)] == rows


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (None, FOOTER),
        (1, FOOTER),
        (1, FOOTER),
        (1, "own"),
        (2, FOOTER),
        (3, FOOTER),
        (4, FOOTER),
        (4, FOOTER),
    ]
    assert [text for _, text, _, _ in run_line_dedup(spark, rows)] == [
        "",
        "",
        "",
        "own",
        "",
        "",
        FOOTER,
        FOOTER,
    ]


def test_preserves_edge_case_documents_and_extra_columns_without_python_udfs(spark):
    docs_df = documents(spark, make_edge_case_documents())
    result_df = drop_common_lines(docs_df)
    assert_same_rows(result_df.drop("n_lines", "n_dropped"), docs_df.drop("n_lines"))
    assert all(
        row["n_lines"] == (row["text"] or "").count("\n") + 1
        for row in collect_dicts(result_df)
    )
    assert set(CONFLICTING_COLUMNS) < set(result_df.columns)
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )
    assert drop_common_lines(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as conn:
        conn.read_parquet(str(data_dir / "documents.parquet")).create_view("documents")
        expected = pa.table(conn.sql(queries.DEDUPLICATED_LINES_SQL))
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_rows(queries.deduplicated_lines(spark, str(data_dir)), expected)
