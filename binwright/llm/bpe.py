"""Encode documents to token IDs and decode them with streaming transducers, without a shuffle.

Results match the ``tokenizers`` library when special tokens are neither added nor skipped. Each function
returns one row per input row, regardless of ``doc_id``, and ignores any extra columns.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.llm.batches import (
    SLICE_BYTES,
    Batches,
    select_id_and_text,
    map_slices,
    slice_batch,
)
from binwright.llm.tokenization import (
    ID_LIST_TYPE,
    CachedPieceEncoder,
    broadcast_tokenizer,
)
from binwright.llm.transducers import StreamDecoder, StreamEncoder, Vocabulary
from binwright.llm.workers import prepare_workers

# Number of characters or token IDs passed to a transducer per call.
STREAM_CHUNK_SIZE = 8192


def encode(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full and return ``doc_id`` and token ``ids``. Null or empty text yields no tokens.

    ``with_decoded`` decodes the tokens in the same pass and adds a ``decoded`` column showing what a model will see.
    Texts and words of any length are streamed. Duplicate rows and null IDs are kept; empty input yields empty output.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            vocabulary, encode_texts = _load_tokenizer(tokenizer.value)
            ids = encode_texts(batch["text"])
            decoded = (
                {"decoded": _decode_id_lists(ids, vocabulary)} if with_decoded else {}
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_slices(select_id_and_text(docs), encode_batches, schema)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and the ``decoded`` text.

    A null list is treated as empty. Null and unknown token IDs are skipped.
    """
    prepare_workers(encoded.sparkSession)
    tokenizer = broadcast_tokenizer(encoded.sparkSession, tokenizer_file)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            vocabulary, _ = _load_tokenizer(tokenizer.value)
            for rows in slice_batch(
                batch, pc.list_value_length(batch["ids"]), SLICE_BYTES // 4
            ):
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "decoded": _decode_id_lists(rows["ids"], vocabulary),
                    }
                )

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    return encoded.select(F.col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, decoded string"
    )


@lru_cache(maxsize=1)
def _load_tokenizer(definition: bytes) -> tuple[Vocabulary, CachedPieceEncoder]:
    """Load the vocabulary and encoder, cached per worker.

    The transducer keeps no state between words, so its output is safe to cache.
    """
    vocabulary = Vocabulary(definition)

    def encode_pieces(pieces: list[str]) -> pa.Array:
        feed = StreamEncoder(vocabulary).feed
        return pa.array(
            [
                list(chain.from_iterable(_process_in_chunks(feed, piece)))
                for piece in pieces
            ],
            ID_LIST_TYPE,
        )

    return vocabulary, CachedPieceEncoder(encode_pieces)


def _decode_id_lists(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    feed = StreamDecoder(vocabulary).feed
    ids = id_lists.values.fill_null(-1).to_numpy()
    offsets = id_lists.offsets.to_pylist()
    return pa.array(
        [
            "".join(_process_in_chunks(feed, ids[start:stop]))
            for start, stop in pairwise(offsets)
        ],
        pa.string(),
    )


def _process_in_chunks(feed: Callable, sequence: Sequence) -> Iterator:
    for start in range(0, len(sequence), STREAM_CHUNK_SIZE):
        yield feed(
            sequence[start : start + STREAM_CHUNK_SIZE],
            start + STREAM_CHUNK_SIZE >= len(sequence),
        )
