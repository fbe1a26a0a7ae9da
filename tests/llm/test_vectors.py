"""Tests for nearest-neighbour search and near-duplicate detection on embeddings, checked against brute force."""

import logging
import math
from itertools import product

import numpy as np
import pytest

from binwright.llm import queries, vectors
from binwright.llm.embedding_dedup import Subspaces, near_duplicate_vectors
from binwright.llm.neighbours import (
    CrossPolytopeLSH,
    SearchSettings,
    nearest_neighbours,
    prune_index,
)
from tests.llm.corpus import make_embeddings_df, reference_connected_components
from tests.support import group_values_by_key, collect_dicts, collect_sorted_tuples

INVALID_VECTORS = list(
    enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]],
        start=100,
    )
)


def exact_neighbours(embeddings: np.ndarray, query_id: int, k: int) -> list[int]:
    scores = (embeddings * embeddings[query_id]).sum(axis=1)
    return [
        int(vec_id)
        for vec_id in np.argsort(-scores, kind="stable")
        if vec_id != query_id
    ][:k]


def validate_and_compute_recall(
    result_df, embeddings: np.ndarray, query_ids: range, k: int
) -> float:
    rows = sorted(
        collect_dicts(result_df),
        key=lambda row: (row["query_id"], -row["score"], row["vec_id"]),
    )
    assert [(row["query_id"], row["rank"]) for row in rows] == list(
        product(query_ids, range(1, k + 1))
    )
    exact_scores = [
        embeddings[row["query_id"]] @ embeddings[row["vec_id"]] for row in rows
    ]
    assert [row["score"] for row in rows] == pytest.approx(exact_scores, rel=1e-12)
    neighbour_ids = group_values_by_key(rows, "query_id", "vec_id")
    assert all(
        len(set(neighbour_ids[query_id]) - {query_id}) == k for query_id in query_ids
    )
    return (
        np.mean(
            [
                len(
                    set(neighbour_ids[query_id])
                    & set(exact_neighbours(embeddings, query_id, k))
                )
                for query_id in query_ids
            ]
        )
        / k
    )


def test_pseudo_rotation_is_orthogonal_and_mixes_coordinates():
    rotation = vectors.pseudo_rotate(np.eye(64), [1])
    assert rotation @ rotation.T == pytest.approx(np.eye(64), abs=1e-12)
    assert np.abs(rotation).max() < 0.6


def test_probe_sequence_starts_at_nearest_signed_axis_and_covers_all_buckets():
    embeddings = np.random.default_rng(0).normal(size=(20, 8))
    rotated = vectors.pseudo_rotate(embeddings, [0, 0, 0])
    lsh = CrossPolytopeLSH(length=8, bits=6, tables=2, seed=0)
    probes = lsh.probe(embeddings, 64)
    assert (probes[:, 0, 0] // 4 == np.hstack([rotated, -rotated]).argmax(axis=1)).all()
    assert (np.sort(probes.reshape(20, -1)) == np.arange(128)).all()
    assert (lsh.probe(embeddings, 5) == probes[:, :, :5]).all()


def test_neighbours_query_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
            "vec_id", "embedding"
        )
    )
    embeddings = np.array([vector for _, vector in rows])
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, data_dir),
            embeddings,
            range(0, len(embeddings), 20),
            20,
        )
        >= 0.9
    )


def test_recall_holds_out_of_sample_with_varying_norms_and_many_duplicates(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(vectors, "TILE_VALUES", 32 * 40)
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(1500, 24)) * rng.lognormal(0, 0.5, (1500, 1))
    embeddings[::3] = embeddings[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(embeddings.tolist())))
    with caplog.at_level(logging.INFO, "binwright"):
        settings = SearchSettings(tables=4, bucket_rows=32, sample_queries=60)
        result_df = nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id % 5 = 0"), 10, settings
        )
    assert (
        validate_and_compute_recall(result_df, embeddings, range(0, 1500, 5), 10) >= 0.9
    )
    num_probes, num_buckets, _ = caplog.records[-1].args
    assert num_probes < num_buckets / 4


def test_prune_index_keeps_only_probed_buckets(spark):
    index_df = spark.range(100).selectExpr(
        "id AS node", "array(1.0D) AS vector", "array(id, 100 + id DIV 2) AS buckets"
    )
    pruned_df = prune_index(index_df, index_df.filter("node = 7"))
    assert collect_sorted_tuples(pruned_df.select("group", "node")) == [
        (7, 7),
        (103, 6),
        (103, 7),
    ]


def test_small_index_returns_all_neighbours_and_ignores_invalid_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0]),
        (3, [2.0, 0.0, 5.0]),
        (4, [-1.0, 0.0]),
        (4, [3.0, 0.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*rows, *INVALID_VECTORS, (None, [9.0, 9.0])]
    )
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id = 1 OR vec_id >= 100"),
        20,
        SearchSettings(recall=0.1),
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]
    empty_df = make_embeddings_df(spark, [])
    assert (
        nearest_neighbours(empty_df, embeddings_df).isEmpty()
        and nearest_neighbours(embeddings_df, empty_df).isEmpty()
    )


@pytest.mark.parametrize(
    ("length", "threshold", "block_length"), [(64, 0.9, 8), (12, 0.97, 2)]
)
def test_counts_each_edge_exactly_once_across_cells_and_tiles(
    spark, monkeypatch, length, threshold, block_length
):
    monkeypatch.setattr(vectors, "TILE_VALUES", 150 * vectors.padded_length(length))
    rng = np.random.default_rng(2)
    # A third of the rows cluster around one centre, with cosine similarities on both sides of the threshold.
    centres = rng.normal(size=(100, length))[
        rng.integers(100, size=900) * (np.arange(900) % 3 > 0)
    ]
    embeddings = centres + rng.normal(size=centres.shape) * math.sqrt(
        1.1 / threshold - 1.1
    )
    embeddings[800:] = embeddings[rng.integers(10, size=100)]
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    expected = reference_connected_components(
        unit_vectors @ unit_vectors.T >= threshold, list(range(900))
    )
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, list(enumerate(embeddings.tolist()))),
        threshold,
        block_length,
        60,
    )
    assert collect_sorted_tuples(result_df) == [
        (*row, row[0] == row[2]) for row in expected
    ]


def test_blockwise_comparison_of_large_cell_matches_brute_force(spark):
    angles = np.random.default_rng(3).uniform(0, 2 * np.pi, 2000)
    embeddings = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((2000, 14))])
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, list(enumerate(embeddings.tolist()))), math.cos(0.012)
    )
    assert collect_sorted_tuples(
        result_df.drop("kept")
    ) == reference_connected_components(
        embeddings @ embeddings.T >= math.cos(0.012), list(range(2000))
    )


def test_vectors_are_replicated_to_few_cells_of_fine_grid():
    subspaces = Subspaces(
        threshold=0.9, length=64, block_length=8, grid_bits=12, seed=0
    )
    row_indices, _, is_home_cell = subspaces.cells(
        subspaces.codes(np.random.default_rng(4).normal(size=(200, 64)))[0]
    )
    assert row_indices[is_home_cell].tolist() == list(range(200))
    assert len(row_indices) / 200 < 0.1 * 2**12


def test_invalid_vectors_are_singletons_and_matching_is_scale_invariant(spark):
    rows = [
        (1, [1e-200, 1e-200]),
        (2, [1e200, 1e200, 0.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (4, [-1.0, -1.0]),
    ]
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, [*rows, *INVALID_VECTORS, (None, [1.0, 1.0])])
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, *dict(INVALID_VECTORS))]
    assert collect_sorted_tuples(result_df) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).isEmpty()


def test_duplicates_query_matches_brute_force(spark, small_data):
    ids, embeddings = zip(
        *collect_sorted_tuples(
            spark.read.parquet(f"{small_data}/embeddings.parquet").drop("label")
        ),
        strict=True,
    )
    unit_vectors = np.array(embeddings) / np.linalg.norm(
        embeddings, axis=1, keepdims=True
    )
    result_df = queries.embedding_duplicates(spark, small_data).drop("kept")
    assert collect_sorted_tuples(result_df) == reference_connected_components(
        unit_vectors @ unit_vectors.T >= 0.9, list(ids)
    )
