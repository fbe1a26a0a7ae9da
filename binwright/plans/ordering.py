"""Ranking, running totals and lag without moving an entire group into a single task.

An ``order`` is a list of ascending sort columns that together define a total order with no ties.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binwright.functions.columns import ColumnOrName, collect_sorted_list
from binwright.plans.staging import stage

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

SortOrder = Sequence[ColumnOrName]


def top_n_as_array(df: DataFrame, order: SortOrder, count: int) -> DataFrame:
    """Return a single row whose ``items`` array contains the first ``count`` rows in sort order."""
    keyed_df = df.select(F.struct(*order).alias("key"), F.struct("*").alias("item"))
    return (
        keyed_df.orderBy("key")
        .limit(count)
        .select(collect_sorted_list("item", "key").alias("items"))
    )


def top_n_rows(df: DataFrame, order: SortOrder, count: int) -> DataFrame:
    """Return the first ``count`` rows with a 1-based ``rank``. Each task shuffles only its local top rows."""
    return (
        top_n_as_array(df, order, count)
        .select(F.posexplode("items"))
        .selectExpr("pos + 1 AS rank", "col.*")
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group with a 1-based ``rank``.

    Below the window group limit threshold, Spark limits each group before the shuffle, so a skewed group
    shuffles at most ``count`` rows per task. For larger counts, groups are ranked across range partitions.
    """
    rank = F.col("rank")
    if count < int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        rank_window = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("rank", F.row_number().over(rank_window)).filter(
            rank <= count
        )
    ranked_df = with_running_totals(df, order, {"rank": F.lit(1)}, by)
    return ranked_df.filter(rank <= count).withColumn("rank", rank.cast("int"))


def with_row_number(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers using a distributed sort and per-partition offsets."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned_df = stage(
        sorted_df.withColumns(
            {
                "_block": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_block").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, size, first_row_id in partition_stats:
        offsets[partition_id] = start - first_row_id
        start += size
    row_number = F.col("_serial") + F.get(F.lit(offsets), F.col("_block"))
    return partitioned_df.withColumn(output_col, row_number).drop("_block", "_serial")


def with_running_totals(
    df: DataFrame,
    order: SortOrder,
    totals: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums within each group, up to and including the current row.

    Each range partition computes local running sums and adds the group's totals from preceding partitions.
    """
    if not by:
        return with_running_totals(
            df.withColumn("_all", F.lit(0)), order, totals, ["_all"]
        ).drop("_all")
    partitioned_df = _partition_by_range(df, by, order)
    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*by, "_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = (
        partitioned_df.groupBy(*by, "_block")
        .agg(*(F.sum(value).alias(f"_{name}") for name, value in totals.items()))
        .withColumns(
            {f"_{name}": F.sum(f"_{name}").over(offset_window) for name in totals}
        )
    )
    running_sums = {
        name: F.sum(value).over(running_window) + F.zeroifnull(f"_{name}")
        for name, value in totals.items()
    }
    return (
        partitioned_df.join(offsets_df, [*by, "_block"])
        .withColumns(running_sums)
        .select(*df.columns, *totals)
    )


def with_lag(
    df: DataFrame, by: Sequence[str], order: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add the previous row's value within each group, or null for the first row. ``value_col`` must be non-null."""
    partitioned_df = _partition_by_range(df, by, order)
    boundary_df = (
        partitioned_df.groupBy(*by, "_block")
        .agg(F.max_by(value_col, F.struct(*order)).alias("_last"))
        .withColumn(
            "_last", F.lag("_last").over(Window.partitionBy(*by).orderBy("_block"))
        )
    )
    local_lag = F.lag(value_col).over(Window.partitionBy(*by, "_block").orderBy(*order))
    return partitioned_df.join(boundary_df, [*by, "_block"]).select(
        *df.columns, F.coalesce(local_lag, "_last").alias(output_col)
    )


def _partition_by_range(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition rows evenly and add the partition ID as ``_block``. A skewed group spans multiple partitions.

    Range boundaries are sampled, so the result is staged to give all consumers the same partitioning.
    """
    return stage(
        df.repartitionByRange(*by, *order).withColumn("_block", F.spark_partition_id())
    )
