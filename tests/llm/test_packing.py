"""Tests that sequence packing preserves all tokens, respects capacity limits and needs little padding."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from binwright.llm import packing, queries
from binwright.llm.packing import PackingSettings
from binwright.llm.queries import BYTE_TOKENIZER
from binwright.plans.staging import create_local_dataframe
from tests.llm.corpus import (
    documents,
    ids_to_bytes,
    reference_encode,
    make_edge_case_documents,
)
from tests.support import group_values_by_key, collect_dicts, collect_sorted_tuples


def expected_segments(rows: list[tuple], max_length: int) -> list[tuple]:
    segments = []
    for doc_id, text in rows:
        ids = [*reference_encode(BYTE_TOKENIZER, text), 2]
        for segment_index, stop in enumerate(sorted(range(len(ids), 0, -max_length))):
            start = max(stop - max_length, 0)
            segments.append(
                (
                    doc_id,
                    segment_index,
                    start,
                    stop - start,
                    ids_to_bytes(ids[start:stop]),
                )
            )
    return sorted(segments, key=repr)


def validate_packed_sequences(
    packed_rows: list[dict], settings: PackingSettings
) -> dict[int, list[int]]:
    packed_rows = sorted(packed_rows, key=lambda row: row["offset"])
    lengths, offsets = (
        group_values_by_key(packed_rows, "sequence_id", column)
        for column in ("length", "offset")
    )
    for sequence_id, segment_lengths in lengths.items():
        assert offsets[sequence_id] == [
            sum(segment_lengths[:index]) for index in range(len(segment_lengths))
        ]
        assert (
            np.array(
                [
                    sum(segment_lengths),
                    len(segment_lengths),
                    sum(length**2 for length in segment_lengths),
                ]
            )
            <= settings.capacity
        ).all()
    return lengths


@pytest.mark.parametrize(
    "rules",
    [
        PackingSettings(256, group_pieces=20),
        PackingSettings(256, documents=2),
        PackingSettings(
            256, documents=3, attention=20_000, weights=(1, 1, 1), rule="dot_product"
        ),
    ],
)
def test_packs_edge_case_documents_losslessly_within_capacity(spark, rules):
    segments_df = packing.chunk_documents(
        documents(spark, make_edge_case_documents()),
        BYTE_TOKENIZER,
        2,
        rules.longest_piece,
    )
    packed_df = packing.pack(segments_df, rules)
    rows = sorted(collect_dicts(packed_df), key=lambda row: row["offset"])
    actual = sorted((tuple(row.values())[:5] for row in rows), key=repr)
    assert actual == expected_segments(make_edge_case_documents(), rules.longest_piece)
    lengths = validate_packed_sequences(rows, rules)
    ids = group_values_by_key(rows, "sequence_id", "ids")
    assembled = {
        row["sequence_id"]: (row["lengths"], row["ids"])
        for row in collect_dicts(packing.assemble_sequences(packed_df))
    }
    assert assembled == {
        sequence_id: (lengths[sequence_id], b"".join(ids[sequence_id]))
        for sequence_id in lengths
    }


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_weights_determine_best_fit_among_feasible_sequences(rule):
    def get_last_segment_sequence(**options) -> int:
        return packing.pack_best_fit(
            np.array([80, 30, 30, 10]), PackingSettings(100, rule=rule, **options)
        )[0][-1]

    assert get_last_segment_sequence() == 0
    assert get_last_segment_sequence(documents=3, weights=(0.01, 1, 0.01)) == 1
    assert get_last_segment_sequence(attention=80**2) == 1
    assert get_last_segment_sequence(attention=80**2, documents=2) == 3


def test_padding_is_under_one_percent_with_multiple_groups(spark):
    lengths = (
        np.random.default_rng(0).lognormal(5.5, 0.8, 20_000).astype(int) % 1024 + 1
    )
    settings = PackingSettings(group_pieces=5000)
    packed_df = packing.pack(
        create_local_dataframe(spark, lengths[:, None].tolist(), "length long"),
        settings,
    )
    assert (
        len(validate_packed_sequences(collect_dicts(packed_df), settings))
        <= 1.01 * lengths.sum() / 1024
    )


def test_isolates_oversized_or_null_segments_and_handles_column_conflicts(spark):
    schema = "length int, offset string, serial string, row string"
    packed_df = packing.pack(
        create_local_dataframe(
            spark, [(length, "a", "b", "c") for length in (None, 5000, 3, 3)], schema
        )
    )
    assert packed_df.columns == ["length", "serial", "row", "sequence_id", "offset"]
    assert sorted(
        group_values_by_key(collect_dicts(packed_df), "sequence_id", "length").values(),
        key=repr,
    ) == [[3, 3], [5000], [None]]
    assert packing.pack(
        packing.chunk_documents(documents(spark, []), BYTE_TOKENIZER, 2, 1024)
    ).isEmpty()


def test_query_packing_is_near_optimal(spark, small_data):
    texts = collect_sorted_tuples(
        spark.read.parquet(f"{small_data}/documents.parquet").select("doc_id", "text")
    )
    rows = collect_dicts(queries.packed_documents(spark, small_data))
    expected = [
        (*segment[:4], zlib.crc32(segment[4]))
        for segment in expected_segments(texts, 1024)
    ]
    assert sorted(tuple(row.values())[:5] for row in rows) == sorted(expected)
    lower_bound = max(
        math.ceil(sum(row["length"] for row in rows) / 1024),
        sum(row["length"] > 512 for row in rows),
    )
    assert len(validate_packed_sequences(rows, PackingSettings())) <= 1.03 * lower_bound


def test_packing_is_independent_of_input_partitioning(spark, many_partitions):
    # A third of the rows are duplicates of a single row.
    segments_df = spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "map('a', 1) AS tags"
    )
    segments_df = segments_df.selectExpr(
        "*", "1 + pmod(xxhash64(doc_id), 32) AS length"
    )

    def pack_and_collect(df) -> list[list[tuple]]:
        packed_df = packing.pack(df, PackingSettings(tokens=32, group_pieces=100))
        sequences_df = packed_df.groupBy("sequence_id").agg(
            F.collect_list(F.struct("offset", "doc_id"))
        )
        return sorted(
            sorted(map(tuple, segments)) for _, segments in sequences_df.collect()
        )

    assert pack_and_collect(segments_df.coalesce(1)) == pack_and_collect(
        segments_df.repartition(7, "length")
    )
