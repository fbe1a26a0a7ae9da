"""Approximate nearest neighbour search with multi-probe cross-polytope LSH.

Each hash function rotates a unit vector and returns the nearest signed axis; several hashes are concatenated into a
bucket id for each hash table. A query probes the closest buckets in every table, and the candidates are reranked by
exact inner product (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance", 2015).

The number of probes needed for a given recall depends on the data, so it is calibrated: brute-force search computes
the ground truth for a bounded query sample, and all queries use the fewest probes that reach the target recall on it.
"""

import logging
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.llm import vectors
from binwright.llm.batches import Batches, fingerprint
from binwright.llm.tiles import compare_cogroups
from binwright.llm.vectors import (
    validate_embeddings,
    to_padded_matrix,
    padded_length,
    pseudo_rotate,
    split_range,
    unit,
)
from binwright.llm.workers import prepare_workers
from binwright.plans.ordering import top_n_per_group
from binwright.plans.skew import with_join_hint, can_broadcast
from binwright.plans.staging import (
    frees_its_tables,
    row_count,
    stage,
    stage_with_metrics,
)

log = logging.getLogger(__name__)

_QUERIES_PER_BATCH = 256
_SCORES_PER_BATCH = 2**20
# Scores are negated so that an ascending sort orders entries by highest score, then by id.
_TOP_K_TYPE = "array<struct<negated: double, vec_id: long>>"


@dataclass(frozen=True)
class SearchSettings:
    """LSH index parameters and the target ``recall``, measured on at most ``sample_queries`` queries."""

    tables: int = 8
    bucket_rows: int = 512
    recall: float = 0.96
    sample_queries: int = 256
    seed: int = 0


class Calibration(NamedTuple):
    """The number of probes per table and the recall measured against brute-force search."""

    probes: int
    recall: float


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Cross-polytope hash functions for ``tables`` hash tables with ``2**bits`` buckets each."""

    length: int
    bits: int
    tables: int
    seed: int

    def probe(self, matrix: np.ndarray, probes: int) -> np.ndarray:
        """Return each row's probe sequence per table, own bucket first. Bucket ids are unique across tables."""
        unit_vectors = unit(matrix)
        return np.stack(
            [
                self._probe_table(unit_vectors, table, probes)
                for table in range(self.tables)
            ],
            axis=1,
        )

    def buckets(self, vector_col: str, probes: int) -> Column:
        """Return an array column of the bucket ids to probe for each vector, across all tables."""

        def compute_buckets(column: pa.Array) -> pa.Array:
            matrix = to_padded_matrix(column, self.length)
            batch_size = min(
                _QUERIES_PER_BATCH,
                max(_SCORES_PER_BATCH // (probes * min(probes, 2 * self.length)), 1),
            )
            ids = np.concatenate(
                [
                    self.probe(matrix[part], probes)
                    for part in split_range(0, len(matrix), batch_size)
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(matrix) + 1) * ids[0].size, ids.ravel()
            )

        return F.arrow_udf(compute_buckets, "array<long>")(vector_col)

    def _probe_table(
        self, unit_vectors: np.ndarray, table: int, probes: int
    ) -> np.ndarray:
        num_rows = len(unit_vectors)
        bits_per_hash = self.length.bit_length()
        buckets = np.full((num_rows, 1), table)
        costs = np.zeros((num_rows, 1))
        for bit_offset in range(0, self.bits, bits_per_hash):
            # The last hash uses only as many axes as the remaining bits can encode.
            num_axes = 2 ** (min(self.bits - bit_offset, bits_per_hash) - 1)
            rotated = pseudo_rotate(unit_vectors, [self.seed, table, bit_offset])[
                :, :num_axes
            ]
            similarity = np.hstack([rotated, -rotated])
            vertices = np.argsort(-similarity, axis=1, kind="stable")[:, :probes]
            gaps = (
                similarity.max(axis=1, keepdims=True)
                - np.take_along_axis(similarity, vertices, axis=1)
            ) ** 2
            buckets = (buckets[:, :, None] * 2 * num_axes + vertices[:, None]).reshape(
                num_rows, -1
            )
            costs = (costs[:, :, None] + gaps[:, None]).reshape(num_rows, -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, :probes]
            buckets = np.take_along_axis(buckets, best, axis=1)
            costs = np.take_along_axis(costs, best, axis=1)
        return buckets


@frees_its_tables
def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each query's approximate top ``count`` neighbours by inner product, excluding its own id.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a 1-based
    ``rank``, ``vec_id`` and the exact ``score``, with ties broken by smallest id. Queries with too few candidates are
    retried with more probes, so each gets ``count`` results whenever that many exist.

    Rows with a null id are dropped, as are vectors that are null, zero, or have a null or non-finite component. Rows
    are deduplicated by id, as in ``validate_embeddings``. Shorter vectors are zero-padded. The result is empty if
    either input is empty.
    """
    if count < 1:
        raise ValueError("At least one neighbour must be asked for.")
    prepare_workers(embeddings.sparkSession)
    (corpus, corpus_dim), (pending, query_dim) = _stage_valid_vectors(
        embeddings
    ), _stage_valid_vectors(queries)
    bits = max(round(math.log2(max(row_count(corpus), 1) / settings.bucket_rows)), 4)
    lsh = CrossPolytopeLSH(
        padded_length(max(corpus_dim, query_dim), 8),
        bits,
        settings.tables,
        settings.seed,
    )
    # Duplicate vectors tie for every query, so only those with the smallest ids can appear in the results.
    eligible = top_n_per_group(
        corpus.withColumn("copy", fingerprint("vector")), ["copy"], ["node"], count + 1
    )
    index = stage(
        eligible.select("node", "vector", lsh.buckets("vector", 1).alias("buckets"))
    )

    probes, recall = calibrate_probes(index, pending, lsh, count, settings)
    log.info(
        "%d of %d buckets per table give a recall of %.3f on the sampled queries.",
        probes,
        2**bits,
        recall,
    )
    results = None
    while True:
        hashed_queries = stage(
            pending.withColumn("buckets", lsh.buckets("vector", probes))
        )
        top_k = _find_top_k(
            _explode_buckets(hashed_queries),
            prune_index(index, hashed_queries),
            lsh,
            count,
        )
        completed = stage(
            top_k if probes >= 2 ** bits else top_k.filter(F.size("best") == count)
        )
        results = completed if results is None else results.union(completed)
        if probes >= 2 ** bits or row_count(completed) == row_count(pending):
            break
        pending = stage(pending.join(completed, "node", "left_anti"))
        probes = min(8 * probes, 2**bits)
    return results.select("node", F.posexplode("best")).select(
        F.col("node").alias("query_id"),
        (F.col("pos") + 1).alias("rank"),
        "col.vec_id",
        (0 - F.col("col.negated")).alias("score"),
    )


def calibrate_probes(
    index: DataFrame,
    queries: DataFrame,
    lsh: CrossPolytopeLSH,
    count: int,
    settings: SearchSettings,
) -> Calibration:
    """Find the minimum number of probes that reaches the target recall on a sample of the queries."""
    sample = (
        queries.orderBy(F.xxhash64("node"), "node")
        .limit(settings.sample_queries)
        .toArrow()
    )
    exact = _find_exact_neighbours(index, sample, lsh.length, count)
    targets = (
        index.join(with_join_hint(stage(exact)), "node")
        .groupBy("query")
        .agg(F.collect_list("buckets"))
        .collect()
    )
    if not targets:
        return Calibration(2**lsh.bits, 1.0)
    query_vectors = dict(
        zip(
            sample["node"].to_pylist(),
            to_padded_matrix(sample["vector"], lsh.length),
            strict=True,
        )
    )

    max_probes = 16
    while True:
        max_probes = min(max_probes, 2**lsh.bits)
        required_probes = []
        for query_id, buckets in targets:
            hits = (
                lsh.probe(query_vectors[query_id][None], max_probes)
                == np.array(buckets)[:, :, None]
            ).any(axis=1)
            required_probes += np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, max_probes + 1
            ).tolist()
        probes = int(
            np.quantile(required_probes, settings.recall, method="inverted_cdf")
        )
        if probes <= max_probes:
            return Calibration(
                probes, float(np.mean(np.array(required_probes) <= probes))
            )
        max_probes *= 4


def prune_index(index: DataFrame, hashed_queries: DataFrame) -> DataFrame:
    """Explode the index by bucket. If the probed buckets can be broadcast, drop the others before the shuffle."""
    probed = stage(_explode_buckets(hashed_queries).select("group").distinct())
    entries = _explode_buckets(index)
    return (
        entries.join(F.broadcast(probed), "group", "left_semi")
        if can_broadcast(probed)
        else entries
    )


def _find_exact_neighbours(
    index: DataFrame, sample: pa.Table, dim: int, count: int
) -> DataFrame:
    """Return the exact top ``count`` ``node`` ids per sampled ``query``, in one scan and without shuffling vectors."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield from pa.table(
                {"query": sample["node"], "best": _rerank(dim, count, sample, batch)}
            ).to_batches()

    batch_top_k = index.select("node", "vector").mapInArrow(
        score_batches, f"query long, best {_TOP_K_TYPE}"
    )
    top_k = top_n_per_group(
        batch_top_k.select("query", F.inline("best")),
        ["query"],
        ["negated", "vec_id"],
        count,
    )
    return top_k.select("query", F.col("vec_id").alias("node"))


def _stage_valid_vectors(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """Stage the valid vectors, keyed by ``node``, and return them with their maximum dimension."""
    valid = (
        validate_embeddings(embeddings)
        .filter("vector IS NOT NULL")
        .withColumnRenamed("id", "node")
    )
    staged, (max_dim,) = stage_with_metrics(
        valid, F.coalesce(F.max(F.size("vector")), F.lit(1))
    )
    return staged, max_dim


def _explode_buckets(df: DataFrame) -> DataFrame:
    return df.select("node", "vector", F.explode("buckets").alias("group"))


def _find_top_k(
    queries: DataFrame, candidates: DataFrame, lsh: CrossPolytopeLSH, count: int
) -> DataFrame:
    """For each query ``node``, collect the top ``count`` candidates that share a ``group`` with it into ``best``.

    Partial results are merged in two stages, across buckets and then across the tiles of large buckets, so neither
    aggregation grows with both the bucket count and the tile count.
    """

    def rank_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        query_tile = query_tile if len(candidate_tile) else query_tile.slice(0, 0)
        top_k = _rerank(lsh.length, count, query_tile, candidate_tile)
        return pa.table(
            {
                "node": query_tile["node"],
                "tile": query_tile["second_tile"],
                "best": top_k,
            }
        )

    tile_rows = max(vectors.TILE_VALUES // lsh.length, 1)
    partials = compare_cogroups(
        queries,
        candidates,
        tile_rows,
        rank_tile,
        f"node long, tile long, best {_TOP_K_TYPE}",
    )
    # A vector appears at most once per table, so this prefix still contains the full top k after deduplication.
    prefix = F.slice(
        F.sort_array(F.flatten(F.collect_list("best"))), 1, count * lsh.tables
    )
    merged = F.slice(F.array_distinct(prefix), 1, count).alias("best")
    return partials.groupBy("node", "tile").agg(merged).groupBy("node").agg(merged)


def _rerank(
    dim: int, count: int, queries: pa.Table, candidates: pa.Table | pa.RecordBatch
) -> pa.ListArray:
    """Return the top ``count`` vectors in a candidate tile for each query in a query tile.

    A matrix multiplication shortlists the candidates. Its rounding error depends on a row's position in the matrix,
    so the shortlisted scores are recomputed per pair, which gives a pair the same score in every table.
    """
    query_matrix = to_padded_matrix(queries["vector"], dim)
    matrix = to_padded_matrix(candidates["vector"], dim)
    query_ids = queries["node"].to_numpy()
    candidate_ids = candidates["node"].to_numpy()
    tol = (
        4
        * dim
        * np.finfo(float).eps
        * np.abs(matrix).max(initial=0)
        * np.abs(query_matrix).sum(axis=1, keepdims=True)
    )
    kth = max(len(candidate_ids) - count - 1, 0)
    results = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
    for part in split_range(
        0, len(query_matrix), max(_SCORES_PER_BATCH // max(len(candidate_ids), 1), 1)
    ):
        approx_scores = query_matrix[part] @ matrix.T
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth, None] - tol[part]
        i, j = np.nonzero(
            ~(approx_scores < threshold) & (query_ids[part, None] != candidate_ids)
        )
        i += part.start
        neg_scores = np.empty(len(i))
        for pairs in split_range(0, len(i), _SCORES_PER_BATCH // dim):
            neg_scores[pairs] = 0 - (query_matrix[i[pairs]] * matrix[j[pairs]]).sum(
                axis=1
            )
        order = np.lexsort((candidate_ids[j], neg_scores, i))
        top_k = order[np.arange(len(i)) - np.searchsorted(i, i) < count]
        results.append((i[top_k], neg_scores[top_k], candidate_ids[j[top_k]]))
    query_indices, neg_scores, neighbours = map(
        np.concatenate, zip(*results, strict=True)
    )
    entries = pa.StructArray.from_arrays(
        [neg_scores, neighbours], ["negated", "vec_id"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(query_indices, np.arange(len(query_matrix) + 1)), entries
    )
