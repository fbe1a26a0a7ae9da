"""Tests that quantizing embeddings to byte codes causes no false negatives in the near-duplicate join."""

import math

import numpy as np
import pytest

from binwright.llm import vectors
from binwright.llm.embedding_dedup import Subspaces, near_duplicate_vectors
from tests.llm.corpus import make_embeddings_df
from tests.support import collect_sorted_tuples


def make_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = vectors.unit(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def clipped_directions(dim: int) -> np.ndarray:
    """Return directions that rotate onto the axes, so their one nonzero coordinate far exceeds the byte range."""
    return vectors.pseudo_rotate(np.eye(dim), [0]).T


@pytest.mark.parametrize("length", [8, 64, 1024])
@pytest.mark.parametrize("threshold", [-1, 0.5, 0.9, 0.9999])
def test_quantized_pairs_at_threshold_are_within_distance_bounds(length, threshold):
    rng = np.random.default_rng(0)
    subspaces = Subspaces(threshold, length, block_length=8, grid_bits=0, seed=0)
    unit_vectors = vectors.unit(
        np.vstack([rng.normal(size=(500, length)), clipped_directions(length)])
    )
    block_sq_distances = (
        (
            subspaces.codes(unit_vectors).astype(int)
            - subspaces.codes(make_vectors_at_cosine(unit_vectors, threshold, rng))
        )
        ** 2
    ).sum(axis=2)
    assert block_sq_distances.sum(axis=0).max() <= subspaces.reach
    assert block_sq_distances.min(axis=0).max() <= subspaces.budget


def test_empty_tile_adds_no_edges(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_VALUES", 8)
    embeddings = 1 + np.random.default_rng(2).normal(0, 0.01, (12, 8))
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, list(enumerate(embeddings.tolist())))
    )
    assert collect_sorted_tuples(result_df) == [
        (vec_id, 11, 0, vec_id == 0) for vec_id in range(12)
    ]
