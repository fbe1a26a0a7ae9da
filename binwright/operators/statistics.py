"""Per-run metrics for cleaned runs, and aggregates at the bin, seed, seed-bin pair and full-history grain."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.functions.numeric import (
    is_above,
    clamp_min,
    clamp,
    round_half_up,
    spread,
)
from binwright.schema import NAME_COLUMNS

# Maps each statistic name to its aggregate function and input column.
AggregateSpecs = Mapping[str, tuple[Callable[[str], Column], str]]

BIN_REPORT_STATISTICS: AggregateSpecs = {
    "avg_coverage_before": (F.avg, "coverage_before"),
    "avg_coverage_after": (F.avg, "coverage_after"),
    "avg_improvement": (F.avg, "improvement"),
    "avg_coverage_gap": (F.avg, "coverage_gap"),
    "avg_bin_weight": (F.avg, "bin_weight"),
    "avg_weighted_priority": (F.avg, "weighted_priority"),
    "total_hits": (F.sum, "hits"),
    "total_executions": (F.sum, "times_executed"),
    "record_count": (F.count, "*"),
    "avg_exec_efficiency": (F.avg, "execution_efficiency"),
}
_BIN_STATE_STATISTICS: AggregateSpecs = {
    "std_coverage_before": (spread, "coverage_before"),
    "avg_hits": (F.avg, "hits"),
    "avg_total": (F.avg, "total"),
    "avg_times_executed": (F.avg, "times_executed"),
    "avg_hit_rate_computed": (F.avg, "hit_rate_computed"),
    "avg_hit_rate_consistency": (F.avg, "hit_rate_consistency"),
    "avg_total_hit_rate": (F.avg, "total_hit_rate"),
}
SEED_STATISTICS: AggregateSpecs = {
    "avg_improvement": (F.avg, "improvement"),
    "std_improvement": (spread, "improvement"),
    "max_improvement": (F.max, "improvement"),
    "run_count": (F.count, "*"),
    "avg_weighted_imp": (F.avg, "weighted_improvement"),
    "avg_exec_efficiency": (F.avg, "execution_efficiency"),
    "bins_covered": (F.count_distinct, "bin_name"),
    "total_hits": (F.sum, "hits"),
    "total_exec": (F.sum, "times_executed"),
}
PAIR_STATISTICS: AggregateSpecs = {
    "seedbin_avg_improvement": (F.avg, "improvement"),
    "seedbin_count": (F.count, "*"),
    "seedbin_avg_hits": (F.avg, "hits"),
    "seedbin_avg_exec": (F.avg, "times_executed"),
    "seedbin_weighted_imp": (F.avg, "weighted_improvement"),
}
PAIR_MEANS = {
    name: column
    for name, (function, column) in PAIR_STATISTICS.items()
    if function is F.avg
}


def build_aggregates(specs: AggregateSpecs) -> list[Column]:
    """Build aliased aggregate expressions to pass to ``agg``."""
    return [_build_aggregate(name, *spec) for name, spec in specs.items()]


@cache
def run_metrics() -> dict[str, Column]:
    """Return expressions for a cleaned run's improvement, coverage gap, priority, hit rates and efficiency."""
    coverage_before = F.col("coverage_before")
    weight = F.col("bin_weight")
    hits = F.col("hits")
    executions = F.col("times_executed")
    improvement = F.col("coverage_after") - coverage_before
    gap = 1 - coverage_before
    hit_rate = clamp(hits / executions)
    return {
        "improvement": improvement,
        "coverage_gap": gap,
        "weighted_priority": gap * weight,
        "hit_rate_computed": hit_rate,
        "hit_rate_consistency": 1 - F.abs(coverage_before - hit_rate),
        "execution_efficiency": improvement / executions,
        "relative_gain": F.when(
            coverage_before > 0, F.try_divide(improvement, coverage_before)
        ).otherwise(0.0),
        "weighted_improvement": improvement * weight,
        "total_hit_rate": clamp(hits / clamp_min("total", 1.0)),
    }


def with_metrics(runs: DataFrame) -> DataFrame:
    """Add the derived metric columns to cleaned runs."""
    return runs.withColumns(run_metrics())


def compute_bin_statistics(runs: DataFrame) -> DataFrame:
    """Compute all per-bin statistics used by reports, profiles and features in a single aggregation."""
    return runs.groupBy("bin_name").agg(
        *build_aggregates(BIN_REPORT_STATISTICS),
        *build_aggregates(_BIN_STATE_STATISTICS),
    )


def build_bin_report(bin_stats: DataFrame) -> DataFrame:
    """Select the coverage, gap, weight, priority and execution columns from the bin statistics."""
    return bin_stats.select("bin_name", *BIN_REPORT_STATISTICS)


@cache
def typical_run() -> list[Column]:
    """Return expressions for a bin's mean run from its statistics. Unlike in the bin report, priority is a product of means."""
    gap = 1 - F.col("avg_coverage_before")
    passthrough_metrics = (
        "hits",
        "total",
        "times_executed",
        "hit_rate_computed",
        "hit_rate_consistency",
        "total_hit_rate",
    )
    return [
        F.col("avg_coverage_before").alias("coverage_before"),
        gap.alias("coverage_gap"),
        F.col("avg_bin_weight").alias("bin_weight"),
        round_half_up(gap * F.col("avg_bin_weight")).alias("weighted_priority"),
        *(F.col(f"avg_{name}").alias(name) for name in passthrough_metrics),
    ]


def build_bin_profile(bin_stats: DataFrame) -> DataFrame:
    """Build the profile that the recommender uses as each bin's current state."""
    return bin_stats.select("bin_name", *typical_run())


def reliability(improvement_col: str) -> Column:
    """Divide a seed's improvement by ``std_improvement``. The epsilon lets a zero-variance seed rank first instead of failing."""
    return F.col(improvement_col) / (F.col("std_improvement") + 1e-9)


def compute_seed_statistics(
    runs: DataFrame, pair_stats: DataFrame | None = None
) -> DataFrame:
    """Compute per-seed statistics and reliability scores. Passing ``pair_stats`` avoids a shuffle by seed and bin."""
    scores = {
        "reliability": reliability("avg_improvement"),
        "weighted_reliability": reliability("avg_weighted_imp"),
    }
    if pair_stats is None:
        return (
            runs.groupBy("seed")
            .agg(*build_aggregates(SEED_STATISTICS))
            .withColumns(scores)
        )
    # Union in one row per pair to count bins. Their measures are null, so all other aggregates ignore them.
    combined_df = runs.unionByName(
        pair_stats.select("seed", "seedbin_count"), allowMissingColumns=True
    )
    count_specs = {
        "run_count": (F.count, "bin_name"),
        "bins_covered": (F.count, "seedbin_count"),
    }
    return (
        combined_df.groupBy("seed")
        .agg(*build_aggregates({**SEED_STATISTICS, **count_specs}))
        .withColumns(scores)
    )


def compute_pair_statistics(runs: DataFrame) -> DataFrame:
    """Compute statistics for each seed-bin pair present in the runs."""
    return runs.groupBy(*NAME_COLUMNS).agg(*build_aggregates(PAIR_STATISTICS))


def summary(runs: DataFrame, bins: DataFrame, seeds: DataFrame) -> DataFrame:
    """Summarize the full history in one row. ``bins`` and ``seeds`` must each have one row per name."""
    totals = runs.agg(
        F.count("*").alias("total_records"),
        round_half_up(F.avg("coverage_before")).alias("avg_coverage_before"),
        round_half_up(F.avg("coverage_after")).alias("avg_coverage_after"),
        round_half_up(F.avg("improvement")).alias("avg_improvement"),
        round_half_up(F.stddev_samp("improvement")).alias("std_improvement"),
        F.sum("hits").try_cast("bigint").alias("total_hits"),
        F.sum("times_executed").try_cast("bigint").alias("total_executions"),
        round_half_up(F.avg("bin_weight")).alias("avg_bin_weight"),
        round_half_up(F.avg("weighted_priority")).alias("avg_weighted_priority"),
        round_half_up(
            F.try_divide(100.0 * F.count_if(is_above("improvement", 0)), F.count("*")),
            2,
        ).alias("pct_improved"),
        round_half_up(F.avg("execution_efficiency"), 6).alias("avg_exec_efficiency"),
        round_half_up(F.avg("hit_rate_consistency")).alias("avg_hit_rate_consistency"),
    )
    return totals.select(
        "total_records",
        bins.agg(F.count("*")).scalar().alias("total_bins"),
        seeds.agg(F.count("*")).scalar().alias("total_seeds"),
        *totals.columns[1:],
    )


@cache
def _build_aggregate(
    name: str, function: Callable[[str], Column], column: str
) -> Column:
    return function(column).alias(name)
