"""Cached tokenization that encodes each distinct word once per worker.

Texts are split into pieces only at word boundaries that hold regardless of context, so concatenating the token ids
of the pieces gives exactly the token ids of the full text.
"""

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from binwright.llm.batches import to_binary_array, utf8_buffers

MAX_TOKENIZER_BYTES = 64 * 2**20
MEMO_BYTES = 32 * 2**20
ID_LIST_TYPE = pa.list_(pa.int32())

# The two word patterns of byte-level tokenizers: whitespace is either prefixed to the next word or dropped.
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_CHARACTER_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}]
_SPACE_NORMALIZER = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_CONTEXT_OPTIONS = ("lstrip", "rstrip", "single_word", "normalized")
# No piece can contain this separator, because pretokenize splits between its two characters.
_SEPARATOR = "~ "
_PIECES_PER_CALL = 256


def broadcast_tokenizer(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file. Relative paths are resolved against ``$TOKENIZER_DIR``."""
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), file)
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer.")
    with open(path, "rb") as definition:
        return spark.sparkContext.broadcast(definition.read())


def get_word_pattern(config: dict) -> str | None:
    """Return the tokenizer's word regex, or None if ``pretokenize`` is not known to be exact for this tokenizer."""
    normalizer = config["normalizer"] or {"normalizers": []}
    match config["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            pattern, safe_normalizers = (
                SPACE_PREFIXED_WORD_PATTERN,
                _CHARACTER_NORMALIZERS,
            )
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        } if (
            pattern == BARE_WORD_PATTERN
        ):
            safe_normalizers = [*_CHARACTER_NORMALIZERS, _SPACE_NORMALIZER]
        case _:
            return None
    added_tokens_are_safe = not any(
        re.search("[ \n.,~]", token["content"]) or any(map(token.get, _CONTEXT_OPTIONS))
        for token in config["added_tokens"]
    )
    normalizers_are_safe = all(
        step in safe_normalizers for step in normalizer.get("normalizers", [normalizer])
    )
    return (
        pattern
        if added_tokens_are_safe
        and normalizers_are_safe
        and config["model"]["type"] == "BPE"
        else None
    )


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, and return a flat array of pieces with each text's offsets into it.

    A piece ends before a space or line feed that follows a non-whitespace character, and before a
    period or comma that follows an ASCII letter.
    """
    data, text_offsets = utf8_buffers(texts)
    positions = np.flatnonzero(
        (data == ord(" "))
        | (data == ord("\n"))
        | (data == ord("."))
        | (data == ord(","))
    )
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    may_follow_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    follows_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(
        data[positions] <= ord(" "), ~may_follow_space, follows_letter
    )
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, piece_offsets).view(pa.string()), np.searchsorted(
        piece_offsets, text_offsets
    )


class CachedPieceEncoder:
    """Encodes texts piece by piece, caching about ``MEMO_BYTES`` of ``encode_pieces`` results."""

    def __init__(self, encode_pieces: Callable[[list[str]], pa.Array]):
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        pieces, text_offsets = pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        ids_by_piece = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(text_offsets), ids_by_piece.values
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        # Frequent words tend to be cached first, so evict the newest entries when the cache is full.
        while self._pieces.nbytes + self._ids.nbytes > MEMO_BYTES:
            num_retained = len(self._pieces) * 7 // 8
            self._pieces, self._ids = (
                self._pieces[:num_retained],
                self._ids[:num_retained],
            )
        input_indices = (
            pc.index_in(self._pieces, value_set=distinct_pieces)
            .fill_null(-1)
            .to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._pieces) + np.arange(
                len(cache_misses)
            )
            pieces = distinct_pieces.take(cache_misses)
            ids = self._encode_pieces(pieces.to_numpy(zero_copy_only=False).tolist())
            self._pieces, self._ids = pa.concat_arrays(
                [self._pieces, pieces]
            ), pa.concat_arrays([self._ids, ids])
        return self._ids.take(cache_indices)


@lru_cache(maxsize=1)
def library_encoder(definition: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts with the ``tokenizers`` library, without adding special tokens."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if get_word_pattern(json.loads(definition)) is None:
        return lambda texts: pa.array(
            [encode(text.as_py()) for text in texts], ID_LIST_TYPE
        )

    # CachedPieceEncoder forwards only cache misses, so the library's own cache would just add overhead.
    tokenizer.model._resize_cache(0)
    tokenizer.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
    separator_id = tokenizer.token_to_id(_SEPARATOR)

    def encode_pieces(pieces: list[str]) -> pa.ListArray:
        batches = (
            pieces[start : start + _PIECES_PER_CALL]
            for start in range(0, len(pieces), _PIECES_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                encode(_SEPARATOR.join([*batch, ""])) for batch in batches
            ),
            np.int32,
        )
        end_offsets = np.flatnonzero(ids == separator_id) - np.arange(len(pieces))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), ids[ids != separator_id]
        )

    return CachedPieceEncoder(encode_pieces)


def append_end_id(encoded: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text, and return the flattened ids (little-endian uint32) and the text offsets."""
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
    return ids.astype("<u4"), offsets + np.arange(len(offsets))
