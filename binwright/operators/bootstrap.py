"""Bootstrap confidence intervals for each bin's mean priority.

Bins are resampled in chunks of bounded size. Most fit in one chunk and need no further aggregation.
Large bins are split into random chunks, and the partial sums are combined per resample.
Sampling is seeded by bin and chunk, so reruns and task retries produce the same interval.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.defaults import MIN_RUNS, RANDOM_STATE
from binwright.functions.numeric import clamp
from binwright.plans.skew import lookup_join
from binwright.plans.staging import stage, stage_small

NUM_RESAMPLES = 200
CHUNK_ROWS = 10_000


def bootstrap_priority_intervals(
    runs: DataFrame,
    confidence_level: float = 0.95,
    num_resamples: int = NUM_RESAMPLES,
    min_runs: int = MIN_RUNS,
    random_state: int = RANDOM_STATE,
) -> DataFrame:
    """Compute a percentile bootstrap interval for the mean priority of each bin with at least ``min_runs`` runs."""
    bin_stats = stage(
        runs.groupBy("bin_name")
        .agg(
            F.count("*").alias("run_count"),
            F.avg("weighted_priority").alias("avg_weighted_priority"),
            F.min("weighted_priority").alias("smallest"),
            F.max("weighted_priority").alias("largest"),
        )
        .where(F.col("run_count") >= min_runs)
    )
    percentiles = _compute_resampled_sums(
        runs, bin_stats, num_resamples, random_state
    ).select(
        "bin_name",
        _percentile((1 - confidence_level) / 2, num_resamples).alias("low"),
        _percentile((1 + confidence_level) / 2, num_resamples).alias("high"),
    )
    bounds = (
        clamp(
            F.col(bound) / F.col("run_count"), F.col("smallest"), F.col("largest")
        ).alias(f"{bound}_priority")
        for bound in ("low", "high")
    )
    return bin_stats.join(percentiles, "bin_name", "left").select(
        "bin_name", "run_count", "avg_weighted_priority", *bounds
    )


def _compute_resampled_sums(
    runs: DataFrame, bin_stats: DataFrame, num_resamples: int, random_state: int
) -> DataFrame:
    """Return a sorted ``sums`` array for each bin, with one priority sum per resample."""
    run_count = F.col("run_count")
    large_bins = stage_small(
        bin_stats.where(run_count > CHUNK_ROWS).select("bin_name", run_count)
    )
    priorities = lookup_join(
        runs.select("bin_name", "run_key", "weighted_priority"),
        large_bins,
        ["bin_name"],
        rows=run_count,
    )
    small_bin_sums = _compute_chunk_sums(
        priorities.where(run_count.isNull()), F.lit(0), num_resamples, random_state
    )
    chunk_id = F.pmod("run_key", F.ceil(run_count / CHUNK_ROWS))
    # Sum as decimals so the total is order-independent. Partial sums that overflow fall back to doubles.
    decimal_part = F.col("part").try_cast("decimal(28, 12)")
    total = F.zeroifnull(F.sum(decimal_part)).cast("double") + F.zeroifnull(
        F.sum(F.when(decimal_part.isNull(), F.col("part")))
    )
    large_bin_sums = (
        _compute_chunk_sums(
            priorities.where(run_count.isNotNull()),
            chunk_id,
            num_resamples,
            random_state,
        )
        .select("bin_name", F.posexplode("sums").alias("resample", "part"))
        .groupBy("bin_name", "resample")
        .agg(total.alias("total"))
        .groupBy("bin_name")
        .agg(F.collect_list("total").alias("sums"))
    )
    return small_bin_sums.unionByName(large_bin_sums).withColumn(
        "sums", F.sort_array("sums")
    )


def _compute_chunk_sums(
    priorities: DataFrame, chunk_id: Column, num_resamples: int, random_state: int
) -> DataFrame:
    """Return a ``sums`` array for each chunk of a bin, with one priority sum per resample."""

    @F.pandas_udf("array<double>")
    def resample_and_sum(chunks: pd.Series, seeds: pd.Series) -> pd.Series:
        return pd.Series(
            np.random.default_rng(seed)
            .choice(values, (num_resamples, len(values)))
            .sum(axis=1)
            for values, seed in zip(chunks, seeds, strict=True)
        )

    seed = F.shiftrightunsigned(F.xxhash64(F.lit(random_state), "bin_name", "chunk"), 1)
    return (
        priorities.where("weighted_priority IS NOT NULL")
        .groupBy("bin_name", chunk_id.cast("bigint").alias("chunk"))
        .agg(F.sort_array(F.collect_list("weighted_priority")).alias("held"))
        .select("bin_name", resample_and_sum("held", seed).alias("sums"))
    )


def _percentile(quantile: float, num_resamples: int) -> Column:
    """Compute a quantile of the sorted ``sums`` array using linear interpolation."""
    index, fraction = divmod(quantile * (num_resamples - 1), 1)
    low = F.get("sums", int(index))
    high = F.get("sums", min(int(index) + 1, num_resamples - 1))
    return low + fraction * (high - low)
