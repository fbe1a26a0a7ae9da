"""Tests that WARC records round-trip exactly, regardless of input split boundaries."""

import gzip
import random
from unittest.mock import Mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from binwright.llm import queries, warc, workers
from binwright.llm.batches import SLICE_BYTES
from binwright.llm.warc_records import Split, parse_record
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"


def make_resource_record(payload: bytes) -> bytes:
    """Build a synthetic record with a folded header and lowercase field names, as another crawler might write."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\ncontent-length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize("gzip_level", [None, 6])
def test_edge_case_pages_round_trip_with_small_splits(spark, tmp_path, gzip_level):
    texts = [
        *EDGE_CASE_TEXTS[2:],
        make_random_text(1, 20_000),
        make_resource_record(b"forged").decode() * 50,
    ]
    rows = [
        (page_id, f"http://example.test/{page_id}", text)
        for page_id, text in enumerate(texts)
    ]
    urls = {
        50: None,
        51: "http://example.test/a b\r\nWARC-Type: x",
        52: "http://example.test/" + "é" * 9000,
    }
    rows += [(page_id, url, str(page_id)) for page_id, url in urls.items()]
    archive_dir = str(tmp_path / "my crawl")
    assert warc.write_archives(
        documents(spark, rows, PAGE_SCHEMA), archive_dir, gzip_level=gzip_level
    ) == len(rows)
    actual = collect_sorted_tuples(
        warc.read_archives(spark, archive_dir, split_bytes=3000).select(
            "page_id", "url", "payload"
        )
    )
    stored_urls = {
        50: "about:blank",
        51: "http://example.test/a%20b%0D%0AWARC-Type:%20x",
    }
    assert actual == [
        (page_id, stored_urls.get(page_id, url), text.encode())
        for page_id, url, text in rows
    ]


@pytest.mark.parametrize("suffix", ["warc", "warc.gz"])
def test_archives_nested_in_payloads_are_candidates_but_not_records(
    spark, tmp_path, suffix
):
    def serialize_record(payload: bytes) -> bytes:
        return (
            gzip.compress(make_resource_record(payload), compresslevel=0)
            if suffix == "warc.gz"
            else make_resource_record(payload)
        )

    # The last nested record ends where its enclosing record does, so its end offset points to a real record.
    payloads = [
        b"first",
        serialize_record(b"inner") * 40,
        make_resource_record(b"decoy")[:-4],
        *(b"%d" % n for n in range(30)),
    ]
    content = b"".join(map(serialize_record, payloads))
    (tmp_path / f"crawl.{suffix}").write_bytes(content)
    (tmp_path / f"empty.{suffix}").touch()
    assert (
        len(list(Split(pa.BufferReader(content), 0, len(content)).candidates()))
        >= len(payloads) + 40
    )
    actual = collect_sorted_tuples(
        warc.read_archives(spark, str(tmp_path), split_bytes=97).select(
            "offset", "payload"
        )
    )
    assert [payload for _, payload in actual] == payloads


@pytest.mark.parametrize(
    "content",
    # Deliberately corrupted archives.
    [
        b"junk" + make_resource_record(b"a"),
        make_resource_record(b"a") + b"junk" + make_resource_record(b"b"),
        gzip.compress(make_resource_record(b"a"))[:-3],
    ],
    ids=["start", "middle", "end"],
)
def test_corrupt_archive_raises_error(spark, tmp_path, content):
    (tmp_path / "crawl.warc").write_bytes(content)
    with pytest.raises(PythonException, match="crawl.warc is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_highly_compressed_split_is_read_in_bounded_batches(tmp_path):
    payload = bytes(SLICE_BYTES // 4)
    path = tmp_path / "crawl.warc.gz"
    path.write_bytes(gzip.compress(make_resource_record(payload)) * 18)
    split = pa.record_batch(
        {"file": [path.as_uri()], "offset": [0], "stop": [path.stat().st_size]}
    )
    batches = list(warc._read_records(iter([split])))
    assert [len(batch) for batch in batches] == [4, 4, 4, 4, 2]
    assert all(
        actual.as_py() == payload for batch in batches for actual in batch["payload"]
    )


def test_record_extending_far_past_split_needs_few_reads():
    record = make_resource_record(random.Random(0).randbytes(10 * 2**20))
    file = Mock(
        wraps=pa.BufferReader(
            gzip.compress(record, compresslevel=0)
            + gzip.compress(make_resource_record(b"next"))
        )
    )
    assert list(Split(file, 0, 100).records()) == [(0, record)]
    assert file.read_at.call_count < 20


@pytest.mark.parametrize(
    ("stated", "page_id"),
    [
        (2**63 - 1, 2**63 - 1),
        (-(2**63), -(2**63)),
        (2**63, None),
        ("9" * 5000, None),
        ("a1", None),
    ],
    ids=["largest", "smallest", "too large", "very long", "word"],
)
def test_page_id_is_null_unless_valid_int64(stated, page_id):
    record = make_resource_record(b"").replace(
        b"Note:", f"WARC-Page-ID: {stated}\r\nNote:".encode()
    )
    assert parse_record(record)["page_id"] == page_id


def test_failed_task_attempt_removes_temp_file(tmp_path):
    with pytest.raises(InterruptedError), workers.task_file(
        tmp_path.as_uri(), "crawl.warc"
    ) as stream:
        stream.write(make_resource_record(b"first"))
        raise InterruptedError
    assert list(tmp_path.iterdir()) == []


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.write_archives(documents(spark, [], PAGE_SCHEMA), str(tmp_path)) == 0
    assert (
        collect_dicts(warc.archived_pages(warc.read_archives(spark, str(tmp_path))))
        == []
    )


def test_query_matches_reference_sql(spark, small_data, tmp_path):
    source_pages = pq.read_table(f"{small_data}/pages.parquet")
    edge_case_pages = [
        {"page_id": -index, "html": text}
        for index, text in enumerate(EDGE_CASE_TEXTS * 2, start=1)
    ]
    pq.write_table(
        pa.concat_tables(
            [source_pages, pa.Table.from_pylist(edge_case_pages, source_pages.schema)]
        ),
        tmp_path / "pages.parquet",
    )
    with duckdb.connect() as conn:
        conn.read_parquet(str(tmp_path / "pages.parquet")).create_view("pages")
        expected = pa.table(conn.sql(queries.ARCHIVED_PAGES_SQL))
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)
