"""Tests that the LSH forest finds the same near-duplicates as an all-pairs comparison of shingle sets."""

import random

import numpy as np
import pytest

from binwright.llm import queries
from binwright.llm.jaccard import LSHForest, drop_near_duplicates, near_duplicate_texts
from binwright.llm.shingles import compute_minhash_signature, hash_shingles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def shingles(text: str | None) -> set[tuple[str, ...]]:
    if text is None:
        return set()
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_jaccard_components(
    rows: list[tuple], threshold: float = 0.8
) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    intersection_sizes = np.array(
        [[len(a & b) for b in shingle_sets] for a in shingle_sets]
    )
    union_sizes = np.maximum(
        intersection_sizes.diagonal()
        + intersection_sizes.diagonal()[:, None]
        - intersection_sizes,
        1,
    )
    return reference_connected_components(
        intersection_sizes / union_sizes >= threshold, [doc_id for doc_id, _ in rows]
    )


def collect_components(df) -> list[tuple]:
    return collect_sorted_tuples(df.select("doc_id", "n_links", "class_id"))


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    words = make_random_text(3, 104).split()
    long_text = make_random_text(4, 20_000)
    texts = [
        *(" ".join(words[:count]) for count in (104, 84, 83)),
        *(
            f"{long_text} {make_random_text(seed, count)}"
            for seed, count in ((5, 10), (6, 10), (7, 9000))
        ),
        *("Two  words", "two\nWORDS", "two words more", None, None, "", " "),
    ]
    rows = list(enumerate(texts))
    assert [n_links for _, n_links, _ in brute_force_jaccard_components(rows)] == [
        1,
        2,
        1,
        1,
        1,
        0,
        1,
        1,
        0,
        0,
        0,
        1,
        1,
    ]
    assert collect_components(
        near_duplicate_texts(documents(spark, rows))
    ) == brute_force_jaccard_components(rows)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = make_edge_case_documents()
    text = dict(rows)[30]
    duplicate_blank_row = (2, EDGE_CASE_TEXTS[2])
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (700, text), (701, f"{text} more"), (0, None)])
    )
    assert_same_rows(
        deduplicated_df,
        documents(spark, [*(set(rows) - {duplicate_blank_row}), (0, None)]),
    )


def test_duplicate_and_null_ids_are_treated_as_separate_rows(spark):
    text = make_random_text(8, 50)
    docs_df = documents(
        spark,
        [
            (5, text),
            (5, text),
            (5, f"{text} more"),
            (None, text),
            (5, "other"),
            (None, "another"),
        ],
    )
    assert collect_components(near_duplicate_texts(docs_df)) == [
        (None, 0, None),
        (None, 3, 5),
        (5, 0, 5),
        *[(5, 3, 5)] * 3,
    ]
    assert collect_sorted_tuples(drop_near_duplicates(docs_df).select("doc_id")) == [
        (None,),
        (5,),
        (5,),
    ]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_selects_longest_prefix_that_meets_recall_target():
    forest = LSHForest()
    prefix_lengths = [
        forest.prefix_for(pair_counts)
        for pair_counts in ({32: 10**5}, {32: 100}, {32: 20}, {32: 20, 5: 20}, {})
    ]
    assert prefix_lengths == [8, 7, 6, 5, 5]
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1)


def test_prefix_collision_rate_matches_recall_model():
    multipliers = (
        np.random.default_rng(0).integers(2**32, size=160, dtype=np.uint32) | 1
    )
    collision_counts = []
    for seed in range(400):
        hashes = hash_shingles(make_random_text(seed, 104), 5)
        match_mask = compute_minhash_signature(
            hashes[:90], multipliers
        ) == compute_minhash_signature(hashes[10:], multipliers)
        collision_counts.append(match_mask.reshape(32, 5).all(axis=1).sum())
    assert np.mean(collision_counts) == pytest.approx(32 * 0.8**5, rel=0.04)
    assert np.var(collision_counts) == pytest.approx(
        32 * 0.8**5 * (1 - 0.8**5), rel=0.25
    )


def test_query_matches_brute_force(spark, small_data):
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{small_data}/documents.parquet").select("doc_id", "text")
    )
    assert any(n_links for _, n_links, _ in brute_force_jaccard_components(rows))
    assert collect_components(
        queries.text_duplicates(spark, small_data)
    ) == brute_force_jaccard_components(rows)
