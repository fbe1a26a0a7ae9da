"""Reshard a dataset with minimal data movement.

A shard is a list of Parquet files, and a row's slot is its position within the shard. A minimum-cost flow over the
shard sizes determines how many bytes move from each source shard to each target shard. Each transfer becomes one block
of contiguous rows. Only files that lose rows are rewritten, each by the tasks that read it, so row data is never
shuffled. The new manifest references all other files in place.
"""

import json
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from binwright.functions.columns import quoted
from binwright.llm.transfers import Transfer, plan_transfers
from binwright.llm.workers import create_output_folder
from binwright.plans.ordering import with_running_totals
from binwright.plans.skew import lookup_join
from binwright.plans.staging import create_local_dataframe, stage, staging_scope
from binwright.sources import filesystem

MANIFEST_FILENAME = "manifest.json"


class ShardFile(NamedTuple):
    """A file containing a contiguous range of slots from one shard."""

    uri: str
    shard: int
    first_slot: int
    rows: int


class Block(NamedTuple):
    """A contiguous row range in a source shard and its position in the target shard."""

    old_shard: int
    old_slot: int
    rows: int
    new_shard: int
    new_slot: int


@dataclass(frozen=True)
class ShardSet:
    """A sharded Parquet dataset."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "ShardSet":
        """Load an unpartitioned Parquet table with one shard per non-empty file, numbered in filename order."""
        df = spark.read.parquet(path)
        files = [
            ShardFile(uri, shard, 0, num_rows)
            for shard, (uri, num_rows) in enumerate(_count_rows_by_file(df))
        ]
        return cls(spark, df.schema, files)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ShardSet":
        """Load a shard set from the manifest that ``reshard`` wrote to ``folder``."""
        manifest = json.loads(
            filesystem.read_text(spark, f"{folder}/{MANIFEST_FILENAME}")
        )
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            [ShardFile(**file) for file in manifest["files"]],
        )

    def rows(self) -> DataFrame:
        """Return all rows with their ``shard`` and ``slot``, replacing any stored columns with those names."""
        data_cols = (
            f"row.{quoted(name)}"
            for name in self.schema.names
            if name.lower() not in ("shard", "slot")
        )
        return _read_rows_with_positions(self).select(*data_cols, "shard", "slot")


def reshard(
    source: ShardSet,
    folder: str,
    capacities: int | Sequence[int],
    size: Column,
    zones: Mapping[int, Hashable] | None = None,
) -> ShardSet:
    """Reshard ``source``, writing the changed files and a manifest to a new folder. Source files are not modified.

    ``capacities`` is either the byte capacity of each target shard or a number of equal-sized shards. ``size`` is a
    row's size in bytes; null counts as 0. Each row is assigned to the transfer containing its midpoint, so a shard
    deviates from its planned size by at most half a row per block boundary. ``zones`` maps shards to zones for
    ``plan_transfers``.

    Rows are identified only by position, so nulls, duplicate rows and arbitrary column names are preserved.
    Rows are never split, so some shards stay empty if rows are very large or there are fewer rows than shards. Empty
    input produces a shard set with no files.
    """
    spark = source.spark
    create_output_folder(spark, folder)
    with staging_scope(spark):
        row_sizes = stage(
            _read_rows_with_positions(
                source, F.coalesce(size.cast("long"), F.lit(0)).alias("size")
            ).drop("row")
        )
        shard_sizes = dict(
            row_sizes.groupBy("shard")
            .agg(F.greatest(F.sum("size"), F.lit(1)))
            .collect()
        )
        if isinstance(capacities, int):
            total_bytes = sum(shard_sizes.values())
            capacities = [
                (total_bytes + shard) // capacities for shard in range(capacities)
            ]
        blocks = _plan_blocks(row_sizes, plan_transfers(shard_sizes, capacities, zones))
        retained_rows = Counter(
            {
                block.old_shard: block.rows
                for block in blocks
                if block.old_shard == block.new_shard
            }
        )
        unchanged_files = {
            file
            for file in source.files
            if file.first_slot + file.rows <= retained_rows[file.shard]
        }
        affected = replace(
            source, files=[file for file in source.files if file not in unchanged_files]
        )
        files = sorted(unchanged_files)
        if affected.files:
            _rewrite_blocks(affected, blocks, f"{folder}/blocks")
            files += _list_appended_files(source, unchanged_files, f"{folder}/blocks")
    # Write the manifest last so that an interrupted run never commits a partial shard set.
    manifest = {
        "schema": source.schema.jsonValue(),
        "files": [file._asdict() for file in files],
    }
    filesystem.write_text(spark, f"{folder}/{MANIFEST_FILENAME}", json.dumps(manifest))
    return replace(source, files=files)


def _file_uri_column(scan: DataFrame) -> Column:
    return scan.metadataColumn("_metadata")["file_path"].alias("uri")


def _count_rows_by_file(scan: DataFrame) -> list[tuple[str, int]]:
    return sorted(scan.select(_file_uri_column(scan)).groupBy("uri").count().collect())


def _read_rows_with_positions(shards: ShardSet, *extra_cols: Column) -> DataFrame:
    """Read each record as a ``row`` struct with its ``shard``, ``slot``, input ``split`` and any ``extra_cols``."""
    paths = (filesystem.escape_glob(unquote(file.uri)) for file in shards.files)
    scan = shards.spark.read.schema(shards.schema).parquet(*paths)
    metadata = scan.metadataColumn("_metadata")
    df = scan.select(
        F.struct(*map(quoted, scan.columns)).alias("row"),
        _file_uri_column(scan),
        metadata["row_index"].alias("slot"),
        metadata["file_block_start"].alias("split"),
        *extra_cols,
    )
    manifest = create_local_dataframe(
        shards.spark, shards.files, "uri string, shard int, first_slot long, rows long"
    )
    return (
        lookup_join(df, manifest, ["uri"], "inner", rows="rows")
        .withColumn("slot", F.col("first_slot") + F.col("slot"))
        .withColumn("split", F.format_string("%015d-%015d", "first_slot", "split"))
        .drop("uri", "first_slot", "rows")
    )


def _plan_blocks(row_sizes: DataFrame, transfers: Sequence[Transfer]) -> list[Block]:
    """Align transfers to row boundaries. Each target shard starts with the rows it retains."""
    plans = []
    for shard, shard_transfers in groupby(transfers, key=lambda transfer: transfer.old):
        _, targets, byte_counts = zip(*shard_transfers, strict=True)
        plans.append((shard, targets, list(accumulate(byte_counts[:-1]))))
    plans_df = create_local_dataframe(
        row_sizes.sparkSession, plans, "shard int, targets array<int>, cuts array<long>"
    )
    midpoint = F.col("through") - F.col("size") / 2
    target = F.get(
        "targets", F.size(F.filter("cuts", lambda boundary: boundary <= midpoint))
    )
    df = with_running_totals(
        row_sizes.select("shard", "slot", "size"),
        ["slot"],
        {"through": "size"},
        by=["shard"],
    )
    ranges = (
        lookup_join(df, plans_df, ["shard"])
        .groupBy("shard", target)
        .agg(F.min("slot"), F.count("*"))
        .collect()
    )

    blocks, next_slot = [], Counter()
    for old_shard, new_shard, old_slot, num_rows in sorted(
        ranges, key=lambda block: (block[0] != block[1], block)
    ):
        blocks.append(
            Block(old_shard, old_slot, num_rows, new_shard, next_slot[new_shard])
        )
        next_slot[new_shard] += num_rows
    return sorted(blocks)


def _rewrite_blocks(affected: ShardSet, blocks: Sequence[Block], folder: str) -> None:
    """Write one partition directory per block and input split, named to sort by target shard and slot."""
    routes = [
        (
            shard,
            [
                (block.old_slot, f"{block.new_shard:09d}-{block.new_slot:015d}")
                for block in shard_blocks
            ],
        )
        for shard, shard_blocks in groupby(blocks, key=lambda block: block.old_shard)
    ]
    routes_df = create_local_dataframe(
        affected.spark,
        routes,
        "shard int, blocks array<struct<start: long, name: string>>",
    )
    block = F.element_at(
        F.filter("blocks", lambda candidate: candidate["start"] <= F.col("slot")), -1
    )
    part_col = "block"
    while part_col in (name.lower() for name in affected.schema.names):
        part_col += "_"
    df = lookup_join(_read_rows_with_positions(affected), routes_df, ["shard"])
    routed = df.withColumn(part_col, F.concat_ws("-", block["name"], "split"))
    routed.sortWithinPartitions(part_col, "slot").select(
        part_col, "row.*"
    ).write.partitionBy(part_col).parquet(folder)


def _list_appended_files(
    source: ShardSet, unchanged_files: set[ShardFile], folder: str
) -> list[ShardFile]:
    """List the rewritten files, assigning them slots after each shard's unchanged files."""
    next_slot, files = Counter(), []
    for file in unchanged_files:
        next_slot[file.shard] += file.rows
    scan = source.spark.read.schema(source.schema).parquet(
        filesystem.escape_glob(folder), recursiveFileLookup=True
    )
    for uri, num_rows in _count_rows_by_file(scan):
        shard = int(uri.rpartition("=")[2].partition("-")[0])
        files.append(ShardFile(uri, shard, next_slot[shard], num_rows))
        next_slot[shard] += num_rows
    return files
