"""Exact medians for groups that are too large for a single task.

Each pass builds a log-scale histogram, partially aggregated before the shuffle, and uses cumulative
counts to locate the median buckets. If each contains a single distinct value, the median is exact.
Otherwise all values are clamped to the range of those buckets, which preserves the median, and the
next pass uses finer buckets. Measures with few significant digits converge in the first pass;
arbitrary doubles need at most three.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binwright.functions.columns import named_struct
from binwright.functions.numeric import clamp
from binwright.plans.skew import lookup_join
from binwright.plans.staging import stage_small

# Number of buckets per power of two in each pass. The last pass uses one bucket per distinct value.
_RESOLUTIONS = (2.0**14, 2.0**33, None)
# Lower bound on log2 of any positive double.
_MIN_LOGARITHM = -1100


def compute_exact_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return a ``medians`` map by column name for each ``key``, omitting all-null columns. The key must be non-null."""
    values_df = df
    for resolution in _RESOLUTIONS:
        median_ranges = stage_small(
            _find_median_ranges(values_df, key, columns, resolution)
        )
        if median_ranges.filter("NOT settled").isEmpty():
            break
        ranges = F.col("ranges")
        clamped_columns = (
            clamp(name, ranges[name]["low"], ranges[name]["high"]).alias(name)
            for name in columns
        )
        values_df = lookup_join(df, median_ranges, [key], rows="most_values").select(
            key, *clamped_columns
        )
    return median_ranges.select(
        key, F.transform_values("ranges", _midpoint).alias("medians")
    )


def _midpoint(_name: Column, middle: Column) -> Column:
    low, high = middle["low"], middle["high"]
    return F.when(low == high, low).otherwise(low / 2 + high / 2)


def _bucket_index(resolution: float | None) -> Column:
    """Return a bucket index that is monotonically non-decreasing in ``value``."""
    value = F.col("value")
    if resolution is None:
        return value
    return F.zeroifnull(
        F.signum(value) * F.rint((F.log2(F.abs(value)) - _MIN_LOGARITHM) * resolution)
    )


def _find_median_ranges(
    df: DataFrame, key: str, columns: Sequence[str], resolution: float | None
) -> DataFrame:
    """Return a ``ranges`` map per key, from column name to the value range of its one or two median buckets."""
    histogram = (
        df.select(key, F.posexplode(F.array(*columns)).alias("slot", "value"))
        .filter("value IS NOT NULL")
        .groupBy(key, "slot", _bucket_index(resolution).alias("bucket"))
        .agg(
            F.count("*").alias("held"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    bucket_window = Window.partitionBy(key, "slot").orderBy("bucket")
    median_buckets = histogram.withColumns(
        {
            "through": F.sum("held").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "count": F.sum("held").over(
                bucket_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    ).filter("2 * through >= count AND 2 * (through - held) <= count")
    column_ranges = median_buckets.groupBy(key, "slot").agg(
        named_struct(low=F.min("low"), high=F.max("high")).alias("range"),
        F.bool_and(F.expr("low = high")).alias("settled"),
        F.max("count").alias("count"),
    )
    entry = F.struct(F.get(F.lit(list(columns)), F.col("slot")), "range")
    return column_ranges.groupBy(key).agg(
        F.map_from_entries(F.collect_list(entry)).alias("ranges"),
        F.bool_and("settled").alias("settled"),
        F.max("count").alias("most_values"),
    )
