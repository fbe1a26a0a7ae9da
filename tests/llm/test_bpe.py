"""Tests that the streaming encoder and decoder match the tokenizers library for any input chunking."""

import hashlib
import random
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from binwright.llm import bpe, queries
from binwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from binwright.llm.transducers import (
    StreamDecoder,
    StreamEncoder,
    Vocabulary,
    compute_lookahead_bound,
)
from tests.llm.corpus import (
    documents,
    reference_encode,
    library_tokenizer,
    make_edge_case_documents,
    make_random_text,
    tokenizer_path,
)
from tests.llm.test_tokenization import edge_case_texts
from tests.support import collect_dicts, collect_sorted_tuples

parametrize_tokenizers = pytest.mark.parametrize(
    "file", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


@cache
def vocabulary(file: str) -> Vocabulary:
    return Vocabulary(Path(tokenizer_path(file)).read_bytes())


def reference_decode(file: str, ids: list[int]) -> str:
    return library_tokenizer(file).decode(ids, skip_special_tokens=False)


def apply_merges_in_order(word: str, merges: list[tuple[str, str]]) -> list[str]:
    spaced = "".join(f" {letter} " for letter in word)
    for left, right in merges:
        spaced = spaced.replace(f" {left}  {right} ", f" {left}{right} ")
    return spaced.split()


def test_lookahead_bound_covers_longest_merge_cascade():
    cascade = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert (
        apply_merges_in_order("abcd", cascade),
        apply_merges_in_order("abcde", cascade),
    ) == (["ab", "cd"], ["a", "bc", "de"])
    assert (
        compute_lookahead_bound(cascade),
        compute_lookahead_bound(cascade[::-1]),
    ) == (5, 2)
    with pytest.raises(ValueError, match="before the merge that makes it"):
        compute_lookahead_bound([("ab", "c"), ("a", "b")])


def test_tokens_before_lookahead_window_are_stable():
    rng = random.Random(0)
    for _ in range(300):
        tokens, merges = list("abc"), []
        for _ in range(rng.randint(1, 12)):
            if "".join(pair := tuple(rng.choices(tokens, k=2))) not in tokens:
                tokens.append("".join(pair))
                merges.append(pair)
        word = "".join(rng.choices(tokens, k=30))
        lookahead = compute_lookahead_bound(merges)
        word_tokens = apply_merges_in_order(word, merges)
        for prefix_length in range(lookahead, len(word)):
            prefix_tokens = apply_merges_in_order(word[:prefix_length], merges)
            while len("".join(prefix_tokens)) + lookahead > prefix_length:
                prefix_tokens.pop()
            assert prefix_tokens == word_tokens[: len(prefix_tokens)]


@parametrize_tokenizers
@settings(deadline=None, database=None, max_examples=500)
@given(text=st.lists(edge_case_texts, max_size=4).map("".join), step=st.integers(1, 9))
def test_encoding_is_independent_of_chunk_size(file, text, step):
    feed = StreamEncoder(vocabulary(file)).feed
    ids = [
        token_id
        for start in range(0, len(text), step)
        for token_id in feed(text[start : start + step])
    ]
    assert ids + feed("", final=True) == reference_encode(file, text)


@parametrize_tokenizers
def test_unicode_pre_tokenization_matches_library(file):
    code_points = [*range(0xD800), *range(0xF900, 0x34000), *range(0xE0000, 0xE0200)]
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert StreamEncoder(vocabulary(file)).feed(text, final=True) == reference_encode(
        file, text
    )


@parametrize_tokenizers
@pytest.mark.parametrize(
    "unit",
    [make_random_text(1, 500).replace(" ", ""), "a", " ", "'", "-=", "語", "7"],
    ids=lambda u: u[:2],
)
def test_encodes_very_long_word_in_constant_memory(file, unit):
    encoder = StreamEncoder(vocabulary(file))
    text = (unit * 20_000)[:20_000] + "s end"
    ids = []
    for start in range(0, len(text), 101):
        ids += encoder.feed(text[start : start + 101])
        assert encoder.held <= 2 * vocabulary(file).lookahead + 30 < 5000
    assert ids + encoder.feed("", final=True) == reference_encode(file, text)


@parametrize_tokenizers
@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 255) | st.integers(0, 50_300)))
def test_incremental_decoding_handles_unknown_ids_and_invalid_utf8(file, ids):
    feed = StreamDecoder(vocabulary(file)).feed
    assert "".join(feed([token_id]) for token_id in ids) + feed(
        [], final=True
    ) == reference_decode(file, ids)


@parametrize_tokenizers
def test_encode_and_decode_match_library_on_edge_cases(spark, file):
    encoded_df = bpe.encode(documents(spark, make_edge_case_documents()), file)
    expected_encoded = [
        (doc_id, reference_encode(file, text))
        for doc_id, text in make_edge_case_documents()
    ]
    assert sorted(collect_sorted_tuples(encoded_df), key=repr) == sorted(
        expected_encoded, key=repr
    )
    expected_decoded = [
        (doc_id, reference_decode(file, ids)) for doc_id, ids in expected_encoded
    ]
    assert sorted(
        collect_sorted_tuples(bpe.decode(encoded_df, file)), key=repr
    ) == sorted(expected_decoded, key=repr)
    if file == BYTE_TOKENIZER:
        assert expected_decoded == [
            (doc_id, text or "") for doc_id, text in make_edge_case_documents()
        ]


def test_handles_null_ids_and_empty_input(spark):
    ids_df = documents(
        spark, [(1, None), (2, [None, 64, -5])], "doc_id long, list array<int>"
    )
    assert collect_sorted_tuples(
        bpe.decode(ids_df.selectExpr("doc_id", "list AS ids"), BYTE_TOKENIZER)
    ) == [(1, ""), (2, "a")]
    assert bpe.decode(
        bpe.encode(documents(spark, []), BYTE_TOKENIZER), BYTE_TOKENIZER
    ).isEmpty()


def test_query_returns_hashes_of_ids_and_decoded_text(spark, small_data):
    texts = dict(
        spark.read.parquet(f"{small_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    for row in collect_dicts(queries.encoded_documents(spark, small_data)):
        ids = reference_encode(WORD_TOKENIZER, texts.pop(row.pop("doc_id")))
        hash_inputs = (" ".join(map(str, ids)), reference_decode(WORD_TOKENIZER, ids))
        assert list(row.values()) == [
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        ]
    assert not texts
