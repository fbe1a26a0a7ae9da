"""Streaming byte-pair encoding (BPE) and decoding, implemented as state machines with bounded buffers.

Merges can cascade leftward, so the end of a word may change earlier tokens. The maximum distance depends only on the
merge list (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A token that ends at least that far
before the end of the input so far is stable: it is emitted, and encoding resumes after it.
"""

import codecs
import json
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import count, pairwise, repeat

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, Tokenizer, normalizers

from binwright.llm.batches import utf8_buffers
from binwright.llm.tokenization import get_word_pattern

# Bytes that a byte-level vocabulary maps to their own code point. The rest map to code points from 256 upward.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
# Matches the last character that cannot combine with a preceding one: not a mark or a non-initial Hangul jamo.
_LAST_STARTER = regex.compile(r"(?r)[^\p{M}\U00001160-\U000011ff]")
_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]+"
# The word patterns need at most this many characters of lookahead to determine where a word ends.
_WORD_CONTEXT = 3


def bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in a byte-level vocabulary."""
    extra_code_points = count(256)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(extra_code_points))
        for byte in range(256)
    ]


@cache
def _build_unicode_fallbacks() -> dict[int, str]:
    """Map letters and digits that the Unicode tables in ``tokenizers`` do not yet recognize to U+FFFD."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", errors="ignore")
    )
    alphanumeric_chars = "".join(regex.findall(_ALPHANUMERIC_PATTERN, all_chars))
    unrecognized_chars = normalizers.Replace(
        Regex(_ALPHANUMERIC_PATTERN), ""
    ).normalize_str(alphanumeric_chars)
    return dict.fromkeys(map(ord, unrecognized_chars), "\N{REPLACEMENT CHARACTER}")


def compute_lookahead_bound(merges: Iterable[Sequence[str]]) -> int:
    """Return an upper bound on how many trailing bytes of a partial word can be retokenized by further input.

    ``unstable_bytes[token]`` is the maximum length of an unstable suffix that starts with that token. If the right
    side of a merge is unstable, so is its left side, whether or not they merge. Merges apply in order, so one pass
    covers every chain.
    """
    unstable_bytes, used_tokens = Counter(), set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"The merge list uses {left + right!r} before the merge that makes it."
            )
        used_tokens.update((left, right))
        unstable_bytes[left] = max(
            unstable_bytes[left], unstable_bytes[right] + len(left)
        )
        unstable_bytes[left + right] = max(
            unstable_bytes[left + right], unstable_bytes[left]
        )
    # The last byte is always unstable, because it takes the end-of-word suffix if the word ends there.
    return max(unstable_bytes.values(), default=0) + 1


class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer, built from its JSON definition."""

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        model = config["model"]
        pattern = get_word_pattern(config)
        decoder = (config["decoder"] or {}).get("type")
        unsupported = any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        if pattern is None or unsupported or decoder not in (None, "ByteLevel"):
            raise ValueError("Only plain byte-level BPE tokenizers can be streamed.")
        ids = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        byte_chars = bytes_to_unicode()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]

        self._words = regex.compile(pattern)
        self.lookahead = compute_lookahead_bound(merges)
        self.byte_ids = [ids[char] for char in byte_chars]
        self.last_byte_ids = [ids[char + word_suffix] for char in byte_chars]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [ids[left + right] for left, right in merges]

        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = regex.compile(
            "|".join(map(regex.escape, longest_first)) or "(?!)"
        )
        self.longest_special = max(map(len, self.special_ids), default=1)

        # Use the library's own normalizer so that composition and lowercasing follow its Unicode tables.
        pipeline_config = config | {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._normalizer = Tokenizer.from_str(json.dumps(pipeline_config)).normalizer
        self._lowers = (
            self._normalizer is not None and self._normalizer.normalize_str("A") == "a"
        )

        # Without a decoder, tokens are output verbatim, separated by spaces.
        self.separator = b"" if decoder else b" "
        id_to_token = {
            token_id: token for token, token_id in (ids | self.special_ids).items()
        }
        char_to_byte = (
            {char: byte for byte, char in enumerate(byte_chars)} if decoder else {}
        )
        output = [b""] * (max(id_to_token) + 1)
        for token_id, token in id_to_token.items():
            byte_values = [char_to_byte.get(char) for char in token]
            output[token_id] = self.separator + (
                token.encode() if None in byte_values else bytes(byte_values)
            )
        self.output_bytes = pa.array(output, pa.large_binary())

    def normalize(self, text: str) -> str:
        """Normalize text before it is matched against the word pattern."""
        if self._normalizer is None or text.isascii():
            return text.lower() if self._lowers else text
        return self._normalizer.normalize_str(text)

    def words(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the ``(start, end)`` span of each word in normalized text."""
        masked_text = (
            text if text.isascii() else text.translate(_build_unicode_fallbacks())
        )
        return map(regex.Match.span, self._words.finditer(masked_text))

    def merge(self, word: bytes, is_whole: bool) -> tuple[list[int], list[int]]:
        """Apply merges in rank order to a whole or partial word, and return the token ids and their end offsets."""
        ids = [self.byte_ids[byte] for byte in word]
        end_offsets = list(range(1, len(word) + 1))
        if is_whole:
            ids[-1] = self.last_byte_ids[word[-1]]
        get_rank = self._ranks.get
        merged_ids = self._merged_ids
        no_merge_rank = len(self._merged_ids)
        ranks = [*map(get_rank, pairwise(ids), repeat(no_merge_rank)), no_merge_rank]
        while (min_rank := min(ranks)) != no_merge_rank:
            idx = ranks.index(min_rank)
            del ids[idx], end_offsets[idx], ranks[idx]
            ids[idx] = token_id = merged_ids[min_rank]
            if idx:
                ranks[idx - 1] = get_rank((ids[idx - 1], token_id), no_merge_rank)
            if idx + 1 < len(ids):
                ranks[idx] = get_rank((token_id, ids[idx + 1]), no_merge_rank)
        return ids, end_offsets


class StreamEncoder:
    """Incrementally encodes arbitrarily split chunks of text, producing the same ids as encoding the full text.

    Between calls it buffers a special token's length of raw text, a few normalized characters, and twice the
    lookahead in bytes. Only a run of combining marks is buffered in full, because normalization has to sort it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._raw, self._unsplit, self._word = "", "", b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes for which no id has been emitted yet."""
        return len(self._raw) + len(self._unsplit) + len(self._word)

    def feed(self, text: str, final: bool = False) -> list[int]:
        """Consume a chunk of text and return the newly stable ids. The encoder resets after the ``final`` chunk."""
        vocabulary = self._vocabulary
        raw = self._raw + text
        pos = 0
        ids = []
        safe_end = len(raw) if final else len(raw) - vocabulary.longest_special
        while (
            special := vocabulary.specials.search(raw, pos)
        ) and special.start() <= safe_end:
            self._split_words(raw[pos : special.start()], ids, final=True)
            ids.append(vocabulary.special_ids[special[0]])
            pos = special.end()
        if not final:
            starter = _LAST_STARTER.search(raw, pos, max(safe_end + 1, pos))
            safe_end = starter.start() if starter else pos
        self._split_words(raw[pos:safe_end], ids, final)
        self._raw = raw[safe_end:]
        return ids

    def _split_words(self, raw: str, ids: list[int], final: bool) -> None:
        text, self._unsplit = self._unsplit + self._vocabulary.normalize(raw), ""
        for start, end in self._vocabulary.words(text):
            if final or end + _WORD_CONTEXT <= len(text):
                ids += self._vocabulary.merge(
                    self._word + text[start:end].encode(), is_whole=True
                )[0]
                self._word = b""
            else:
                # A long word is a run of a single character class, so matching can resume near its end.
                resume_pos = max(start, end - _WORD_CONTEXT)
                self._extend_word(text[start:resume_pos].encode(), ids)
                self._unsplit = text[resume_pos:]
                break

    def _extend_word(self, new_bytes: bytes, ids: list[int]) -> None:
        lookahead = self._vocabulary.lookahead
        for start in range(0, len(new_bytes), lookahead):
            self._word += new_bytes[start : start + lookahead]
            if len(self._word) >= 2 * lookahead:
                word_ids, end_offsets = self._vocabulary.merge(
                    self._word, is_whole=False
                )
                if num_stable := sum(
                    end + lookahead <= len(self._word) for end in end_offsets
                ):
                    ids += word_ids[:num_stable]
                    self._word = self._word[end_offsets[num_stable - 1] :]


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering only the bytes of an incomplete character.

    Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._has_begun = False
        self._characters = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Sequence[int] | np.ndarray, final: bool = False) -> str:
        """Consume a chunk of ids and return the newly decoded text. The decoder resets after the ``final`` chunk."""
        ids = np.asarray(ids, np.int64)
        table = self._vocabulary.output_bytes
        output = utf8_buffers(table.take(ids[(ids >= 0) & (ids < len(table))]))[
            0
        ].tobytes()
        if output and not self._has_begun:
            output, self._has_begun = (
                output.removeprefix(self._vocabulary.separator),
                True,
            )
        self._has_begun &= not final
        return self._characters.decode(output, final)
