"""Approximate aggregations using mergeable sketches, whose memory use does not grow with group size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binwright.defaults import MIN_RUNS
from binwright.functions.columns import named_struct
from binwright.functions.times import utc_date
from binwright.operators.cleaning import (
    deduplicate_and_split_skewed_bins,
    normalized_names,
    repaired_measures,
)
from binwright.operators.validation import cast_run_columns
from binwright.schema import MEASURE_COLUMNS, NAME_COLUMNS

QUANTILE_ACCURACY = 1000
SKETCH_BITS = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def approx_imputation_medians(
    raw_runs: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate imputation medians per raw bin name and globally, with a relative rank error of at most ``1 / accuracy``.

    Both grains reuse the deduplication shuffle, and nothing is persisted. Skewed bins and the whole
    table use sketches; non-skewed bins are small enough that sorting is cheaper.
    """
    measures = repaired_measures()
    approx_agg = _count_and_median_agg(
        lambda name: F.percentile_approx(name, 0.5, accuracy)
    )
    non_skewed_runs, skewed_runs = deduplicate_and_split_skewed_bins(
        cast_run_columns(raw_runs)
    )
    runs = non_skewed_runs.withColumns(measures)
    by_bin = _aggregate_by_bin(runs, _count_and_median_agg(_upper_median))
    if skewed_runs is not None:
        runs = runs.union(skewed_runs.withColumns(measures))
        by_bin = by_bin.union(
            _aggregate_by_bin(skewed_runs.withColumns(measures), approx_agg)
        )
    global_medians = runs.agg(
        F.lit("all").alias("grain"), F.lit("*").alias("bin_name"), approx_agg
    )
    return global_medians.union(by_bin).select(
        "grain", "bin_name", F.inline("estimates")
    )


def approx_improvement_quantiles(
    runs: DataFrame, min_runs: int = MIN_RUNS, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of improvement for each seed."""
    percentiles = F.percentile_approx("improvement", list(QUANTILES.values()), accuracy)
    return (
        runs.groupBy("seed")
        .agg(
            F.count("*").alias("run_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .filter(F.col("run_count") >= min_runs)
    )


def approx_exploration_counts(feed: DataFrame) -> DataFrame:
    """Estimate distinct seeds, bins and pairs per UTC day, and cumulative distinct pairs, with about 1% error.

    The feed is scanned once; only one set of HyperLogLog sketches per day reaches the cumulative union.
    """
    keys_by_metric = {"seeds": ["seed"], "bins": ["bin_name"], "pairs": NAME_COLUMNS}
    sketches = (
        cast_run_columns(feed)
        .filter("finished_at IS NOT NULL")
        .withColumns(normalized_names())
        .groupBy(utc_date("finished_at").alias("run_day"))
        .agg(
            *(
                F.hll_sketch_agg(F.xxhash64(*keys), SKETCH_BITS).alias(name)
                for name, keys in keys_by_metric.items()
            )
        )
    )
    return sketches.select(
        "run_day",
        *(
            F.hll_sketch_estimate(name).alias(f"approx_{name}")
            for name in keys_by_metric
        ),
        F.hll_sketch_estimate(
            F.hll_union_agg("pairs").over(Window.orderBy("run_day"))
        ).alias("approx_pairs_to_date"),
    )


def _count_and_median_agg(median_fn: Callable[[str], Column]) -> Column:
    """Build an aggregate expression for each measure's non-null count and median."""
    measure_structs = (
        named_struct(
            column_name=F.lit(name),
            value_count=F.count(name),
            approx_median=median_fn(name),
        )
        for name in MEASURE_COLUMNS
    )
    return F.array(*measure_structs).alias("estimates")


def _upper_median(name: str) -> Column:
    return F.get(F.sort_array(F.collect_list(name)), (F.count(name) / 2).cast("int"))


def _aggregate_by_bin(runs: DataFrame, estimates: Column) -> DataFrame:
    # A filter on bin_name would be pushed below the shuffle, preventing exchange reuse between the two grains.
    bins = (
        runs.groupBy("bin_name")
        .agg(F.count("bin_name").alias("named_runs"), estimates)
        .filter("named_runs > 0")
    )
    return bins.select(F.lit("bin").alias("grain"), "bin_name", "estimates")
