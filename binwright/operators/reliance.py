"""Identify bins that depend on a single seed and seeds that can be retired from the regression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.defaults import MIN_RUNS, STRONG_IMPROVEMENT_THRESHOLD
from binwright.functions.numeric import is_above, comparable
from binwright.operators import statistics
from binwright.operators.history import History
from binwright.plans.skew import lookup_join
from binwright.plans.staging import stage


def is_proven(
    min_runs: int = MIN_RUNS, threshold: float = STRONG_IMPROVEMENT_THRESHOLD
) -> Column:
    """Return a predicate for seed-bin pairs with at least ``min_runs`` runs and mean improvement above ``threshold``."""
    return F.coalesce(
        (F.col("seedbin_count") >= min_runs)
        & is_above("seedbin_avg_improvement", threshold),
        F.lit(False),
    )


def find_single_seed_bins(
    history: History,
    min_runs: int = MIN_RUNS,
    threshold: float = STRONG_IMPROVEMENT_THRESHOLD,
) -> DataFrame:
    """Return bins that have exactly one proven seed, with its improvement, the best fallback improvement and bin priority."""
    proven = is_proven(min_runs, threshold)
    improvement = F.col("seedbin_avg_improvement")
    bin_stats = statistics.compute_bin_statistics(history.runs).select(
        "bin_name", "avg_coverage_before", "avg_weighted_priority"
    )
    return (
        statistics.compute_pair_statistics(history.runs)
        .groupBy("bin_name")
        .agg(
            F.count_if(proven).alias("proven_seeds"),
            F.min(F.when(proven, F.col("seed"))).alias("seed"),
            F.max(F.when(proven, improvement)).alias("seed_improvement"),
            F.max(F.when(~proven, improvement)).alias("fallback_improvement"),
            F.count("*").alias("seeds_tried"),
        )
        .filter("proven_seeds = 1")
        .drop("proven_seeds")
        .join(bin_stats, "bin_name")
    )


def find_retirable_seeds(pair_stats: DataFrame) -> DataFrame:
    """Return seeds that are neither best nor tied for best on any bin, with their execution cost and smallest shortfall."""
    improvement = F.col("seedbin_avg_improvement")
    best_per_bin = stage(
        pair_stats.groupBy("bin_name").agg(
            F.max(improvement).alias("best"), F.count("*").alias("seeds_tried")
        )
    )
    return (
        lookup_join(pair_stats, best_per_bin, ["bin_name"], rows="seeds_tried")
        .groupBy("seed")
        .agg(
            F.bool_and(comparable(improvement) < comparable("best")).alias(
                "always_beaten"
            ),
            F.sum("seedbin_count").alias("run_count"),
            F.count("*").alias("bins_covered"),
            F.sum(F.col("seedbin_avg_exec") * F.col("seedbin_count")).alias(
                "total_exec"
            ),
            F.min(F.col("best") - improvement).alias("smallest_shortfall"),
        )
        .filter("always_beaten")
        .drop("always_beaten")
    )
