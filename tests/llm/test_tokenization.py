"""Tests that encoding with cached text fragments gives the same token IDs as encoding the full text."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from binwright.llm import tokenization
from binwright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_encode,
    make_random_text,
    tokenizer_path,
)

EDGE_CASE_FRAGMENTS = [
    *"aZs'., \n\t~7éあ\x85\x1c\N{NO-BREAK SPACE}\N{EM SPACE}\N{COMBINING ACUTE ACCENT}",
    "ll",
]
edge_case_texts = st.lists(
    st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>", "<|"]), max_size=30
).map("".join)


@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, database=None)
@given(texts=st.lists(edge_case_texts | st.text(), min_size=1, max_size=20))
def test_cached_encoding_matches_full_text_encoding(file, texts):
    encode = tokenization.library_encoder(Path(tokenizer_path(file)).read_bytes())
    assert encode(pa.array(texts)).to_pylist() == [
        reference_encode(file, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "MEMO_BYTES", 2000)
    encode = tokenization.library_encoder(
        Path(tokenizer_path(BYTE_TOKENIZER)).read_bytes()
    )
    for seed in (1, 2, 1, 3):
        texts = [make_random_text(seed, 300), *filter(None, EDGE_CASE_TEXTS), ""]
        assert encode(pa.array(["skipped", *texts])[1:]).to_pylist() == [
            reference_encode(BYTE_TOKENIZER, t) for t in texts
        ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "one,\ntwo."
    assert tokenization.get_word_pattern(config) is None
    encoded = tokenization.library_encoder(tokenizer_json.encode())(pa.array([text]))
    assert encoded.to_pylist() == [Tokenizer.from_str(tokenizer_json).encode(text).ids]
