"""Tests that token IDs round-trip through bit-plane and byte-plane storage losslessly and in order."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F

from binwright.llm import queries, token_store, workers
from binwright.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import (
    documents,
    ids_to_bytes,
    reference_encode,
    make_edge_case_documents,
)
from tests.support import collect_dicts, collect_sorted_tuples


def serialize_tokens(ids: np.ndarray, ids_per_chunk: int, plane_bits: int) -> bytes:
    stream = pa.BufferOutputStream()
    writer = token_store.PlaneWriter(stream, ids_per_chunk, plane_bits, level=1)
    for batch in np.array_split(ids, 3):
        writer.write(batch)
    writer.finish()
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("chunk_ids", [1, 13, 100, 4096])
def test_reads_arbitrary_token_ranges(plane_bits, chunk_ids):
    ids = np.random.default_rng(0).integers(2**32, size=300, dtype=np.uint32)
    reader = token_store.PlaneReader(
        pa.BufferReader(serialize_tokens(ids, chunk_ids, plane_bits))
    )
    for start, count in ((0, 300), (299, 1), (12, 2), (100, 100), (5, 250)):
        assert reader.read(start, count).tolist() == ids[start : start + count].tolist()


@pytest.mark.parametrize(
    ("plane_bits", "lowest_plane"), [(8, b"\x01\x02\x03"), (1, b"\x05")]
)
def test_file_layout_is_planes_followed_by_index(plane_bits, lowest_plane):
    content = serialize_tokens(np.array([0x0101, 0x0202, 0x0703], "<u4"), 8, plane_bits)
    assert struct.unpack("<QII8s", content[-24:]) == (
        3,
        8,
        plane_bits,
        token_store.MAGIC,
    )
    offsets = np.frombuffer(content[-24 - 8 * (32 // plane_bits + 1) : -24], "<u8")
    assert zstandard.decompress(content[: offsets[1]]) == lowest_plane
    with pytest.raises(ValueError, match="not a whole token file"):
        token_store.PlaneReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_stores_edge_case_documents_in_id_order_across_files(
    spark, tmp_path, many_partitions, plane_bits
):
    store_dir = tmp_path / "my tokens"
    rows = make_edge_case_documents()
    token_store.write_token_store(
        documents(spark, rows), str(store_dir), WORD_TOKENIZER, 2, 500, plane_bits
    )
    assert len(list(store_dir.glob("*.tokens"))) > 1
    actual = sorted(
        collect_dicts(token_store.read_token_store(spark, str(store_dir))),
        key=lambda row: row["start"],
    )
    assert [row["doc_id"] for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row["start"] for row in actual] == list(
        accumulate((row["n_tokens"] for row in actual[:-1]), initial=0)
    )
    expected = [
        (doc_id, ids_to_bytes([*reference_encode(WORD_TOKENIZER, text), 2]))
        for doc_id, text in rows
    ]
    assert sorted(((row["doc_id"], row["ids"]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    (filtered_row,) = collect_dicts(
        token_store.read_token_store(spark, str(store_dir), where=F.col("doc_id") == 30)
    )
    assert filtered_row["ids"] == dict(expected)[30]


def test_empty_store_is_readable_and_overwrite_is_rejected(spark, tmp_path):
    token_store.write_token_store(
        documents(spark, []), str(tmp_path), WORD_TOKENIZER, 2
    )
    assert token_store.read_token_store(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        token_store.write_token_store(
            documents(spark, []), str(tmp_path), WORD_TOKENIZER, 2
        )


def test_only_successful_task_attempts_commit_output(tmp_path):
    with pytest.raises(ConnectionError), workers.task_file(
        tmp_path.as_uri(), "part"
    ) as stream:
        stream.write(b"ha")
        raise ConnectionError
    assert not list(tmp_path.glob("[!.]*"))
    for _ in range(2):
        with workers.task_file(tmp_path.as_uri(), "part") as stream:
            stream.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!.]*")] == [b"whole"]


def test_query_reports_every_document(spark, small_data):
    expected, start = [], 0
    for doc_id, text in collect_sorted_tuples(
        spark.read.parquet(f"{small_data}/documents.parquet").select("doc_id", "text")
    ):
        ids = [*reference_encode(WORD_TOKENIZER, text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(ids_to_bytes(ids))))
        start += len(ids)
    assert collect_sorted_tuples(queries.stored_tokens(spark, small_data)) == expected
