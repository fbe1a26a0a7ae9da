"""Find near-duplicate embeddings with a subspace pigeonhole join, which has no false negatives.

Unit vectors with cosine similarity of at least t have a squared distance of at most 2 - 2t. When split into m
coordinate blocks, at least one block is within 1/m of that bound. Vectors are first rotated to spread differences
across all blocks. Each block is then range-joined on a grid: a vector is assigned to its home cell and replicated to
the higher-numbered cells in range. Candidates are verified with exact cosine similarity, and each pair is counted
only in the first block where it is in range.

Rotated coordinates are quantized to one byte each, forming a *code*, and the distance bound is widened to cover the
rounding error. Block distances are therefore exact, so all tasks agree on which block counts a pair. Only codes are
shuffled to every assigned cell. Full vectors are shuffled only to cells where their code matched a candidate, and
candidate pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.llm import vectors
from binwright.llm.batches import to_binary_array, fingerprint, utf8_buffers
from binwright.llm.links import (
    LINK_STATS_SCHEMA,
    LinkCollector,
    assign_duplicate_classes,
    deduplicate_by_fingerprint,
)
from binwright.llm.tiles import compare_within_groups
from binwright.llm.vectors import (
    validate_embeddings,
    to_padded_matrix,
    padded_length,
    pseudo_rotate,
    rescale_rows,
    split_range,
    unit,
)
from binwright.llm.workers import prepare_workers
from binwright.plans.skew import with_join_hint
from binwright.plans.staging import frees_its_tables, stage, stage_with_metrics

# Standard deviation of a quantized coordinate. Rare values outside int8 are clipped, which never increases a distance.
_SPREAD = 48
# Up to this block length, float32 represents a block's squared distances exactly.
_MAX_BLOCK_DIM = 128
_PANEL_ROWS = 768
_SCREENED_SCHEMA = "node long, group long, is_home boolean"


@dataclass(frozen=True)
class Subspaces:
    """Block layout for a subspace join. All blocks use the same grid of ``2**grid_bits`` cells."""

    threshold: float
    length: int
    block_length: int
    grid_bits: int
    seed: int

    @property
    def blocks(self) -> int:
        """The number of blocks."""
        return self.length // self.block_length

    @property
    def reach(self) -> int:
        """The maximum squared distance between linked codes, allowing a rounding error of one per coordinate."""
        return math.ceil(
            self.length * (_SPREAD * math.sqrt(2 - 2 * self.threshold) + 1) ** 2
        )

    @property
    def budget(self) -> int:
        """The squared distance bound for a single block."""
        return self.reach // self.blocks

    def codes(self, matrix: np.ndarray) -> np.ndarray:
        """Normalize, rotate and quantize vectors into codes indexed by (block, row, coordinate)."""
        codes = np.empty((len(matrix), self.length), np.int8)
        for panel in split_range(0, len(matrix), _PANEL_ROWS):
            rotated = (
                pseudo_rotate(unit(matrix[panel]), [self.seed])
                * _SPREAD
                * math.sqrt(self.length)
            )
            codes[panel] = np.rint(rotated).clip(-127, 127)
        return self.in_blocks(codes)

    def in_blocks(self, codes: np.ndarray) -> np.ndarray:
        """Reshape concatenated codes to (block, row, coordinate)."""
        return codes.reshape(-1, self.blocks, self.block_length).swapaxes(0, 1)

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign one block's points to grid cells, returning row indices, cell IDs and home-cell flags."""
        row_indices = np.arange(len(points))
        squared_dists = np.zeros(len(points))
        cells, home_cells = np.zeros((2, len(points)), np.int64)
        distribution = NormalDist(0, _SPREAD)
        for axis in range(min(self.grid_bits, self.block_length)):
            num_bins = 2 ** len(range(axis, self.grid_bits, self.block_length))
            bin_edges = np.array(
                [
                    -np.inf,
                    *(
                        round(distribution.inv_cdf(k / num_bins))
                        for k in range(1, num_bins)
                    ),
                    np.inf,
                ]
            )
            home_cells = home_cells * num_bins + np.searchsorted(
                bin_edges[1:-1], points[:, axis]
            )
            values = points[row_indices, axis, None]
            bin_dists = (
                squared_dists[:, None]
                + (values - np.clip(values, bin_edges[:-1], bin_edges[1:])) ** 2
            )
            parents, bins = np.nonzero(bin_dists <= self.budget)
            row_indices = row_indices[parents]
            cells = cells[parents] * num_bins + bins
            squared_dists = bin_dists[parents, bins]
        keep_mask = cells >= home_cells[row_indices]
        return (
            row_indices[keep_mask],
            cells[keep_mask],
            (cells == home_cells[row_indices])[keep_mask],
        )


@frees_its_tables
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_length: int = 8,
    cell_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and mark one per connected component as kept.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the component's smallest ID) and ``kept``.
    ``cell_rows`` is the approximate number of vectors per home cell. ``threshold`` is the only setting that affects
    the result.

    Vectors that are null, zero, or contain a null or non-finite value have no links. Shorter vectors are zero-padded.
    Rows with the same ID count as one vector, as in ``validate_embeddings``, and rows with a null ID are dropped.
    Identical vectors with different IDs are linked. Empty input yields empty output. Other columns are ignored.
    """
    if not -1 <= threshold <= 1 or block_length != min(
        padded_length(block_length), _MAX_BLOCK_DIM
    ):
        raise ValueError(
            f"The threshold is a cosine, and the block length a power of two up to {_MAX_BLOCK_DIM}."
        )
    prepare_workers(embeddings.sparkSession)
    members, (num_vectors, max_dim) = stage_with_metrics(
        validate_embeddings(embeddings).withColumn(
            "fingerprint", F.when(F.isnotnull("vector"), fingerprint("vector"))
        ),
        F.count("vector"),
        F.max(F.array_size("vector")),
    )
    grid_bits = (max(math.ceil(num_vectors / cell_rows), 1) - 1).bit_length()
    spaces = Subspaces(
        threshold, padded_length(max_dim, block_length), block_length, grid_bits, seed
    )
    nodes = deduplicate_by_fingerprint(members)
    row_weight = F.lit(spaces.length / vectors.TILE_VALUES)

    candidates = compare_within_groups(
        _assign_codes_to_cells(spaces, nodes),
        row_weight,
        partial(_filter_candidate_rows, spaces),
        _SCREENED_SCHEMA,
    )
    candidate_cells = stage(
        candidates.groupBy("node").agg(
            F.collect_set(F.struct("group", "is_home")).alias("visits")
        )
    )
    candidate_vectors = stage(
        nodes.select("node", "copies", "vector").join(
            with_join_hint(candidate_cells), "node"
        )
    )
    vectors_by_cell = candidate_vectors.select(
        "node", "copies", "vector", F.inline("visits")
    )
    link_stats = compare_within_groups(
        vectors_by_cell,
        row_weight,
        partial(_verify_candidates, spaces),
        LINK_STATS_SCHEMA,
    )
    return assign_duplicate_classes(members.drop("vector"), nodes, link_stats).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        (F.col("id") == F.col("class_id")).alias("kept"),
    )


def _assign_codes_to_cells(spaces: Subspaces, nodes: DataFrame) -> DataFrame:
    """Replicate each ``node``'s ``code`` to its assigned cells. ``group`` encodes both the block and the cell."""

    def encode_and_assign(column: pa.Array) -> pa.Array:
        codes = spaces.codes(to_padded_matrix(column, spaces.length))
        packed_codes = to_binary_array(
            codes.swapaxes(0, 1).ravel(), np.arange(len(column) + 1) * spaces.length
        )
        return pa.StructArray.from_arrays(
            [packed_codes, _compute_cell_assignments(spaces, codes)], ["code", "visits"]
        )

    assign_udf = F.arrow_udf(
        encode_and_assign,
        "struct<code: binary, visits: array<struct<group: long, is_home: boolean>>>",
    )
    assignments = stage(
        nodes.select("node", assign_udf("vector").alias("route")).select(
            "node", "route.*"
        )
    )
    return assignments.select("node", "code", F.inline("visits"))


def _compute_cell_assignments(spaces: Subspaces, codes: np.ndarray) -> pa.Array:
    block_results = [spaces.cells(points) for points in codes]
    row_indices, cells, is_home = map(np.concatenate, zip(*block_results, strict=True))
    blocks = np.repeat(
        np.arange(spaces.blocks), [len(result[0]) for result in block_results]
    )
    order = np.argsort(row_indices, kind="stable")
    assignments = pa.StructArray.from_arrays(
        [(blocks << spaces.grid_bits) + cells, is_home], ["group", "is_home"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices[order], np.arange(codes.shape[1] + 1)),
        assignments.take(order),
    )


def _filter_candidate_rows(
    spaces: Subspaces, first: pa.Table, second: pa.Table | None
) -> pa.Table:
    """Return the rows whose codes belong to at least one candidate pair in this cell."""
    rows = _concat_tiles_home_first(first, second)
    codes = spaces.in_blocks(
        utf8_buffers(rows["code"].combine_chunks())[0].view(np.int8)
    )
    is_candidate = np.zeros(len(rows), bool)
    for _, _, i, j in _iter_candidate_pairs(
        spaces, rows, codes, len(first), within=second is None
    ):
        is_candidate[i] = is_candidate[j] = True
    return rows.select(["node", "group", "is_home"]).filter(is_candidate)


def _verify_candidates(
    spaces: Subspaces, first: pa.Table, second: pa.Table | None
) -> pa.Table:
    """Return link statistics for a cell's candidate pairs whose exact cosine similarity meets the threshold."""
    rows = _concat_tiles_home_first(first, second)
    matrix = rescale_rows(to_padded_matrix(rows["vector"], spaces.length))
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    collector = LinkCollector(rows)
    for left, right, i, j in _iter_candidate_pairs(
        spaces, rows, spaces.codes(matrix), len(first), within=second is None
    ):
        is_link = (
            _compute_inner_products(matrix, left, right, i, j)
            / np.sqrt(squared_norms[i] * squared_norms[j])
            >= spaces.threshold
        )
        collector.add(i[is_link], j[is_link])
    return collector.result()


def _concat_tiles_home_first(*tiles: pa.Table | None) -> pa.Table:
    return pa.concat_tables(
        tile.sort_by([("is_home", "descending")]) for tile in tiles if tile is not None
    )


def _iter_candidate_pairs(
    spaces: Subspaces,
    rows: pa.Table,
    codes: np.ndarray,
    num_left_rows: int,
    within: bool,
) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
    """Range-join a cell's first ``num_left_rows`` rows with the rest, or with themselves if ``within`` is set.

    For each pair of panels (row slices), yields both slices and the row indices of the pairs this cell counts. A pair
    is counted if this is the home cell of at least one row, the squared distance between the codes is at most
    ``spaces.reach``, and this cell's block is the first one within ``spaces.budget``.
    """
    block = rows["group"][0].as_py() >> spaces.grid_bits
    is_home = rows["is_home"].to_numpy()
    full_codes = np.hstack(codes, dtype=float)
    points = np.ascontiguousarray(codes[: block + 1], np.float32)
    squared_norms = np.einsum("ij,ij->i", full_codes, full_codes)

    def is_close_in_block(block_index: int, left: slice, right: slice) -> np.ndarray:
        """Evaluate budget - |a|**2 + 2ab - |b|**2 >= 0 for all pairs with a single matrix multiplication."""
        a = points[block_index, left]
        b = points[block_index, right]
        a = np.column_stack(
            [
                2 * a,
                spaces.budget - np.einsum("ij,ij->i", a, a),
                np.ones(len(a), np.float32),
            ]
        )
        b = np.column_stack(
            [b, np.ones(len(b), np.float32), -np.einsum("ij,ij->i", b, b)]
        )
        return a @ b.T >= 0

    for left in split_range(0, num_left_rows, _PANEL_ROWS):
        for right in split_range(
            left.start if within else num_left_rows, len(rows), _PANEL_ROWS
        ):
            if not (is_home[left.start] or is_home[right.start]):
                continue
            close_mask = is_close_in_block(block, left, right)
            i, j = np.divmod(np.flatnonzero(close_mask), close_mask.shape[1])
            i, j = i + left.start, j + right.start
            belongs_to_cell = (i < j) & (is_home[i] | is_home[j])
            i, j = i[belongs_to_cell], j[belongs_to_cell]
            is_in_range = (
                squared_norms[i]
                + squared_norms[j]
                - 2 * _compute_inner_products(full_codes, left, right, i, j)
                <= spaces.reach
            )
            i, j = i[is_in_range], j[is_in_range]
            for earlier_block in range(block):
                if len(i):
                    is_new = ~is_close_in_block(earlier_block, left, right)[
                        i - left.start, j - right.start
                    ]
                    i, j = i[is_new], j[is_new]
            yield left, right, i, j


def _compute_inner_products(
    matrix: np.ndarray, left: slice, right: slice, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Compute inner products of row pairs (i, j): individually for a few pairs, otherwise by multiplying the panels."""
    if len(i) * matrix.shape[1] <= _PANEL_ROWS**2:
        return np.einsum("ij,ij->i", matrix[i], matrix[j])
    return (matrix[left] @ matrix[right].T)[i - left.start, j - right.start]
