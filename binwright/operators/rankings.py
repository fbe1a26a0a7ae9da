"""Bin and seed rankings derived from the bin, seed and seed-bin pair statistics.

Values are compared at nine decimal places and ties are broken by name in ascending order, so ranks are unique.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.defaults import (
    LOW_COVERAGE_THRESHOLD,
    MIN_RUNS,
    RANKING_LENGTH,
    STRONG_IMPROVEMENT_THRESHOLD,
    TOP_PAIRS,
)
from binwright.functions.numeric import is_above, is_below, desc_rounded, asc_rounded
from binwright.operators.statistics import build_bin_report
from binwright.plans.ordering import (
    SortOrder,
    with_row_number,
    with_running_totals,
    top_n_rows,
)


def coverage_order() -> SortOrder:
    """Return the sort order for bins by ascending mean coverage."""
    return asc_rounded("avg_coverage_before"), "bin_name"


def priority_order() -> SortOrder:
    """Return the sort order for bins by descending mean weighted priority."""
    return desc_rounded("avg_weighted_priority"), "bin_name"


def reliability_order() -> SortOrder:
    """Return the sort order for seeds by descending weighted reliability."""
    return desc_rounded("weighted_reliability"), "seed"


def get_low_coverage_bins(
    bin_stats: DataFrame,
    threshold: float = LOW_COVERAGE_THRESHOLD,
    count: int = RANKING_LENGTH,
) -> DataFrame:
    """Return up to ``count`` bins with mean coverage below the threshold, ranked lowest first."""
    return top_n_rows(
        build_bin_report(bin_stats).filter(is_below("avg_coverage_before", threshold)),
        coverage_order(),
        count,
    )


def get_priority_bins(bin_stats: DataFrame, count: int = RANKING_LENGTH) -> DataFrame:
    """Return the top bins by mean weighted priority (coverage gap times bin weight)."""
    return top_n_rows(build_bin_report(bin_stats), priority_order(), count)


def get_best_seeds(
    seed_stats: DataFrame, min_runs: int = MIN_RUNS, count: int = RANKING_LENGTH
) -> DataFrame:
    """Return the top seeds by weighted reliability among those with at least ``min_runs`` runs."""
    return top_n_rows(
        seed_stats.filter(F.col("run_count") >= min_runs), reliability_order(), count
    )


def get_top_pairs(pair_stats: DataFrame, count: int = TOP_PAIRS) -> DataFrame:
    """Return the seed-bin pairs with the highest mean improvement."""
    improvements = pair_stats.select(
        "seed", "bin_name", F.col("seedbin_avg_improvement").alias("improvement")
    )
    return top_n_rows(
        improvements, (desc_rounded("improvement"), "seed", "bin_name"), count
    )


def get_strong_seeds(
    seed_stats: DataFrame, threshold: float = STRONG_IMPROVEMENT_THRESHOLD
) -> DataFrame:
    """Return all seeds with mean improvement above the threshold, with their total count on every row."""
    strong_seeds = seed_stats.filter(is_above("avg_improvement", threshold)).select(
        "seed", "avg_improvement", "run_count"
    )
    return strong_seeds.withColumn(
        "strong_seed_count", strong_seeds.agg(F.count("*")).scalar()
    )


def get_best_seed_per_bin(pair_stats: DataFrame) -> DataFrame:
    """Return the seed with the highest mean improvement for each bin, even if that value is zero or negative."""
    candidate = F.struct(
        desc_rounded("seedbin_avg_improvement"),
        "seed",
        "seedbin_avg_improvement",
        "seedbin_count",
    )
    return (
        pair_stats.groupBy("bin_name")
        .agg(F.min(candidate).alias("best"), F.count("*").alias("seeds_tried"))
        .select(
            "bin_name",
            "best.seed",
            F.col("best.seedbin_avg_improvement").alias("historical_improvement"),
            F.col("best.seedbin_count").alias("run_count"),
            "seeds_tried",
        )
    )


def rank_bins_by_priority(bin_stats: DataFrame) -> DataFrame:
    """Rank all bins under both priority definitions and add the cumulative share of total mean priority."""
    priorities = bin_stats.select(
        "bin_name",
        F.col("avg_weighted_priority").alias("mean_priority"),
        (F.col("avg_coverage_gap") * F.col("avg_bin_weight")).alias("profile_priority"),
    )
    ranked_by_profile = with_row_number(
        priorities, (desc_rounded("profile_priority"), "bin_name"), "profile_rank"
    )
    totals = {"mean_rank": F.lit(1), "need_so_far": "mean_priority"}
    ranked = with_running_totals(
        ranked_by_profile, (desc_rounded("mean_priority"), "bin_name"), totals
    )
    cumulative_share = F.try_divide(
        "need_so_far", priorities.agg(F.sum("mean_priority")).scalar()
    )
    return ranked.select(
        *priorities.columns,
        "mean_rank",
        "profile_rank",
        cumulative_share.alias("cumulative_share")
    )
