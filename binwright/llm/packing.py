"""Pack documents into training sequences with best-fit decreasing vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost (the sum of its squared chunk lengths).
Chunks are assigned longest first, each to the best-fitting open sequence with enough capacity in all three
dimensions (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing", 2011).
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.functions.columns import collect_sorted_list, quoted
from binwright.llm.batches import (
    Batches,
    to_binary_array,
    select_id_and_text,
    map_slices,
)
from binwright.llm.tokenization import (
    library_encoder,
    broadcast_tokenizer,
    append_end_id,
)
from binwright.llm.workers import prepare_workers
from binwright.plans.ordering import with_row_number
from binwright.plans.skew import key_hash
from binwright.plans.staging import stage_with_metrics


@dataclass(frozen=True)
class PackingSettings:
    """Sequence capacities and the best-fit heuristic. By default only the token limit constrains packing.

    ``weights`` apply to the three dimensions after normalising by capacity. The ``residual_norm`` rule picks the
    sequence with the smallest residual norm; ``dot_product`` minimises the dot product of the residual and the chunk's
    demand. A task packs at most ``group_pieces`` chunks at a time; larger groups pack more tightly but take longer.
    """

    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"
    group_pieces: int = 16_384

    def __post_init__(self):
        if min(*self.capacity, self.group_pieces) < 1 or self.rule not in (
            "residual_norm",
            "dot_product",
        ):
            raise ValueError(
                "Capacities must be positive, and the rule residual_norm or dot_product."
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        """The per-sequence limits on tokens, documents and attention cost."""
        documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            documents,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacity[2]))


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split the result into chunks of at most ``max_length`` tokens.

    Only a document's first chunk can be shorter than ``max_length``. Returns ``doc_id``, ``piece`` (the chunk index),
    ``start`` (its offset in the document), ``length`` and ``ids`` (little-endian 32-bit). Null or empty text yields
    just the end id. Each row is chunked independently, even if its id is null or duplicated. Empty input gives an
    empty result. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def split(batches: Batches) -> Batches:
        for batch in batches:
            ids, doc_offsets = append_end_id(
                library_encoder(tokenizer.value)(batch["text"]), end_id
            )
            chunk_counts = (np.diff(doc_offsets) + max_length - 1) // max_length
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_idx = (
                np.arange(len(row_idx))
                - (np.cumsum(chunk_counts) - chunk_counts)[row_idx]
            )
            offsets = np.append(
                0,
                doc_offsets[row_idx + 1]
                - (chunk_counts[row_idx] - 1 - chunk_idx) * max_length,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": offsets[:-1] - doc_offsets[row_idx],
                    "length": np.diff(offsets),
                    "ids": to_binary_array(ids, offsets),
                }
            )

    return map_slices(
        select_id_and_text(docs),
        split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(chunks: DataFrame, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and ``offset`` columns or replacing existing ones.

    Chunks that fill a sequence are never shuffled. The rest are sorted by length and row hash, then distributed
    round-robin into groups, so each group has a bounded size and the corpus's length distribution even with duplicate
    rows. Ties go to the earliest opened sequence. A chunk that is oversized or has a null length gets its own
    sequence. Apart from their ids, the sequences are independent of input order and partitioning.
    """
    prepare_workers(chunks.sparkSession)
    chunks, length = chunks.drop("sequence_id", "offset"), F.col("length").cast("long")
    row = F.struct(*map(quoted, chunks.columns)).alias("row")
    row_hash = key_hash(
        name
        for name, dtype in chunks.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    packable = F.coalesce(
        (length < settings.tokens) & (length <= settings.longest_piece), F.lit(False)
    )
    # Staging materialises the generated ids, so they are stable across task retries.
    with_ids = chunks.select(
        row,
        length,
        row_hash.alias("content"),
        F.monotonically_increasing_id().alias("serial"),
    )
    staged, (num_packable,) = stage_with_metrics(with_ids, F.count_if(packable))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("turn", "descending")])
        first_idx, offsets = pack_best_fit(group["length"].to_numpy(), settings)
        return pa.table(
            {
                "serial": group["serial"],
                "sequence_id": group["serial"].take(first_idx),
                "offset": offsets,
            }
        )

    num_groups = max(math.ceil(num_packable / settings.group_pieces), 1)
    sort_cols = ["length", "content", "serial"]
    assignments = (
        with_row_number(staged.filter(packable).select(sort_cols), sort_cols, "turn")
        .select((F.col("turn") % num_groups).alias("group"), "turn", "serial", "length")
        .groupBy("group")
        .applyInArrow(pack_group, "serial long, sequence_id long, offset long")
    )
    singletons = staged.filter(~packable).withColumns(
        {"sequence_id": F.col("serial"), "offset": F.lit(0).cast("long")}
    )
    return singletons.unionByName(
        staged.filter(packable).join(assignments, "serial")
    ).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` into one row per ``sequence_id``, with ``doc_ids`` and ``lengths`` for masking."""
    return packed.groupBy("sequence_id").agg(
        collect_sorted_list("doc_id", "offset").alias("doc_ids"),
        collect_sorted_list("length", "offset").alias("lengths"),
        F.aggregate(
            collect_sorted_list("ids", "offset"),
            F.lit(b""),
            lambda acc, x: F.concat(acc, x),
        ).alias("ids"),
    )


def pack_best_fit(
    lengths: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order. For each, return the index of its sequence's first chunk and its token offset."""
    capacity = np.array(settings.capacity, float)
    scale = np.array(settings.weights) / capacity**2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1).astype(
        float
    )
    residual = np.repeat(capacity[:, None], len(lengths), axis=1)
    first_chunks = []
    first_idx = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for chunk_idx, demand in enumerate(demands):
        sequence_idx = len(first_chunks)
        candidates = np.flatnonzero(residual[0, :sequence_idx] >= demand[0])
        if len(candidates):
            slack = residual.take(candidates, axis=1) - demand[:, None]
            costs = (
                scale @ (slack * slack)
                if settings.rule == "residual_norm"
                else (scale * demand) @ slack
            )
            costs[slack.min(axis=0) < 0] = np.inf
            if costs[best := costs.argmin()] < np.inf:
                sequence_idx = candidates[best]
        if sequence_idx == len(first_chunks):
            first_chunks.append(chunk_idx)
        first_idx[chunk_idx], offsets[chunk_idx] = (
            first_chunks[sequence_idx],
            capacity[0] - residual[0, sequence_idx],
        )
        residual[:, sequence_idx] -= demand
    return first_idx, offsets
