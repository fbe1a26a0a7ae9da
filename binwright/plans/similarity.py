"""Exact set similarity join using prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

When each set's items are sorted by ascending frequency, two similar sets must share an item in their
prefixes. Only those sets are compared, so an item present in nearly all sets generates no candidate
pairs. Identical sets are deduplicated before the search, and every join that can fan out is tiled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.plans.ordering import with_running_totals
from binwright.plans.skew import lookup_join, tiled_join
from binwright.plans.staging import run_concurrently, stage

# Relax the pruning bounds so that floating-point error never prunes a pair exactly at the threshold.
_EPSILON = 1e-9

_SET_COLUMNS = ("id", "size", "owners")
_SET_A_COLUMNS = [f"{name}_a" for name in _SET_COLUMNS]
_SET_B_COLUMNS = [f"{name}_b" for name in _SET_COLUMNS]


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Given ``(owner, item)`` rows, return owner pairs whose sets have a Jaccard similarity of at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must be above 0 and at most 1.")
    members = stage(members.distinct())
    fingerprints, frequencies = run_concurrently(
        members.sparkSession,
        lambda: stage(_compute_fingerprints(members).filter(F.col("size") >= min_size)),
        lambda: stage(members.groupBy("item").agg(F.count("*").alias("frequency"))),
    )
    distinct_sets = stage(
        fingerprints.groupBy("id", "size").agg(
            F.min("owner").alias("owner"), F.count("*").alias("owners")
        )
    )
    set_items = lookup_join(members, distinct_sets, ["owner"], "inner", rows="size")
    set_items = lookup_join(set_items, frequencies, ["item"], rows="frequency").drop(
        "owner"
    )
    ranked_items = stage(
        with_running_totals(
            set_items, ["frequency", "item"], {"position": F.lit(1)}, by=["id"]
        )
    )

    self_pairs = distinct_sets.filter("owners > 1").select(
        *_SET_COLUMNS, *_SET_COLUMNS, "size"
    )
    similar_sets = (
        _count_shared_items(
            _find_candidate_pairs(ranked_items, threshold), ranked_items
        )
        .union(self_pairs)
        .withColumn("jaccard", F.expr("shared / (size_a + size_b - shared)"))
        .filter(F.col("jaccard") >= threshold)
    )
    return _expand_to_owner_pairs(
        similar_sets,
        lookup_join(
            fingerprints, distinct_sets.select("id", "owners"), ["id"], rows="owners"
        ),
    )


def _compute_fingerprints(members: DataFrame) -> DataFrame:
    """Compute the ``size`` and an order-independent 128-bit fingerprint ``id`` of each owner's set."""
    hashes = (F.hex(F.bit_xor(F.xxhash64(F.lit(salt), "item"))) for salt in (0, 1))
    return members.groupBy("owner").agg(
        F.concat_ws(":", *hashes).alias("id"), F.count("*").alias("size")
    )


def _find_candidate_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Return the set pairs that pass the prefix and positional filters, with ``a`` no larger than ``b``."""
    min_overlap_ratio = threshold / (1 + threshold) - _EPSILON
    size = F.col("size")
    remaining = F.col("remaining")
    prefixes = (
        items.withColumn("remaining", size - F.col("position") + 1)
        .filter((F.col("frequency") > 1) & (remaining >= (threshold - _EPSILON) * size))
        .withColumn("leads", remaining >= 2 * min_overlap_ratio * size)
    )
    item_counts = prefixes.groupBy("item").agg(
        F.count_if("leads").alias("rows_a"), F.count("*").alias("rows_b")
    )
    prefixes = lookup_join(
        prefixes, item_counts.filter("rows_a > 0 AND rows_b > 1"), ["item"], "inner"
    )
    join_keys = ["item", "rows_a", "rows_b"]
    prefixes_a = _add_column_suffix(
        prefixes.filter("leads").select(*join_keys, *_SET_COLUMNS, "remaining"),
        "a",
        join_keys,
    )
    prefixes_b = _add_column_suffix(
        prefixes.select(*join_keys, *_SET_COLUMNS, "remaining"), "b", join_keys
    )
    return (
        tiled_join(prefixes_a, prefixes_b, join_keys, "rows_a", "rows_b")
        .filter("size_a < size_b OR size_a = size_b AND id_a < id_b")
        .filter(
            F.least("remaining_a", "remaining_b")
            >= min_overlap_ratio * (F.col("size_a") + F.col("size_b"))
        )
        .select(*_SET_A_COLUMNS, *_SET_B_COLUMNS)
        .distinct()
    )


def _count_shared_items(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each candidate pair's intersection size as ``shared``, using joins to avoid collecting sets into arrays."""
    set_items = items.select(*_SET_COLUMNS, "item")
    return (
        tiled_join(
            candidates,
            _add_column_suffix(set_items, "a", ["item"]),
            _SET_A_COLUMNS,
            F.lit(1),
            "size_a",
        )
        .join(
            _add_column_suffix(set_items, "b", ["item"]), ["id_b", "item"], "left_semi"
        )
        .groupBy(*_SET_A_COLUMNS, *_SET_B_COLUMNS)
        .agg(F.count("*").alias("shared"))
    )


def _expand_to_owner_pairs(similar_sets: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand pairs of similar sets into owner pairs, ordered so that ``owner_a < owner_b``."""
    pairs = tiled_join(
        similar_sets,
        _add_column_suffix(owners, "a"),
        _SET_A_COLUMNS,
        F.lit(1),
        "owners_a",
    )
    pairs = tiled_join(
        pairs, _add_column_suffix(owners, "b"), _SET_B_COLUMNS, "owners_b", "owners_b"
    )
    return pairs.filter("id_a != id_b OR owner_a < owner_b").selectExpr(
        "least(owner_a, owner_b) AS owner_a",
        "greatest(owner_a, owner_b) AS owner_b",
        "if(owner_a < owner_b, size_a, size_b) AS size_a",
        "if(owner_a < owner_b, size_b, size_a) AS size_b",
        "shared",
        "jaccard",
    )


def _add_column_suffix(
    df: DataFrame, suffix: str, keys: Sequence[str] = ()
) -> DataFrame:
    return df.toDF(
        *(name if name in keys else f"{name}_{suffix}" for name in df.columns)
    )
