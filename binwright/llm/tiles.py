"""Pairwise row comparison in bounded-size tiles, regardless of group size.

Oversized groups are hash-partitioned into tiles, and a Python function is called once per required tile pair. The
function compares the rows as matrices and returns a per-row summary, so pairs are never materialised as rows.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.llm.workers import prepare_workers
from binwright.plans.skew import lookup_join
from binwright.plans.staging import stage


def compare_within_groups(
    df: DataFrame,
    row_weight: Column,
    compare: Callable[[pa.Table, pa.Table | None], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare every pair of rows in a ``group`` exactly once. Rows are identified by ``node``.

    ``row_weight`` is the fraction of a tile that a row occupies. ``compare`` receives two tiles, or one tile and None
    for the pairs within that tile.
    """
    prepare_workers(df.sparkSession)
    required_tiles = F.ceil(F.sum(F.least(row_weight, F.lit(1))))
    group_sizes = df.groupBy("group").agg(
        F.count("*").alias("rows"), required_tiles.alias("tiles")
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    tiled = (
        lookup_join(df, stage(group_sizes.filter("tiles > 1")), ["group"], rows="rows")
        .withColumn("own", _assign_tile(num_tiles))
        .withColumn("other", _explode_tile_ids(num_tiles))
        .select(
            *df.columns,
            F.least("own", "other").alias("first_tile"),
            F.greatest("own", "other").alias("second_tile"),
            (F.col("own") > F.col("other")).alias("is_second"),
        )
    )

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        if tile_pair["first_tile"][0] == tile_pair["second_tile"][0]:
            return compare(tile_pair, None)
        return compare(*_split_join_sides(tile_pair))

    return tiled.groupBy("group", "first_tile", "second_tile").applyInArrow(
        compare_tiles, schema
    )


def compare_cogroups(
    first: DataFrame,
    second: DataFrame,
    tile_rows: int,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each row of ``first`` exactly once with each row of ``second`` in the same ``group``.

    Both DataFrames must have the same columns, including ``node``. ``compare`` receives one tile from each side,
    either of which may be empty, with the tile ids in ``first_tile`` and ``second_tile``.
    """
    prepare_workers(first.sparkSession)
    is_second = F.col("is_second")
    combined = first.withColumn("is_second", F.lit(False)).unionByName(
        second.withColumn("is_second", F.lit(True))
    )
    group_sizes = combined.groupBy("group").agg(
        F.count("*").alias("rows"),
        F.ceil(F.count_if(~is_second) / tile_rows).alias("first_tiles"),
        F.ceil(F.count_if(is_second) / tile_rows).alias("second_tiles"),
    )
    first_tiles, second_tiles = (
        F.greatest(name, F.lit(1)) for name in ("first_tiles", "second_tiles")
    )
    own_tile = F.col("own")
    other_tile = F.col("other")
    tiled = (
        lookup_join(
            combined,
            stage(group_sizes.filter("first_tiles > 1 OR second_tiles > 1")),
            ["group"],
            rows="rows",
        )
        .withColumn(
            "own", _assign_tile(F.when(is_second, second_tiles).otherwise(first_tiles))
        )
        .withColumn(
            "other",
            _explode_tile_ids(F.when(is_second, first_tiles).otherwise(second_tiles)),
        )
        .select(
            *combined.columns,
            F.when(is_second, other_tile).otherwise(own_tile).alias("first_tile"),
            F.when(is_second, own_tile).otherwise(other_tile).alias("second_tile"),
        )
    )

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        return compare(*_split_join_sides(tile_pair))

    return tiled.groupBy("group", "first_tile", "second_tile").applyInArrow(
        compare_tiles, schema
    )


def _assign_tile(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_tiles)


def _explode_tile_ids(num_tiles: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), num_tiles - 1))


def _split_join_sides(tile_pair: pa.Table) -> tuple[pa.Table, pa.Table]:
    return tile_pair.filter(pc.invert(tile_pair["is_second"])), tile_pair.filter(
        tile_pair["is_second"]
    )
