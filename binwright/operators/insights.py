"""Coverage reports for review meetings: by threshold, by design scope, and by seed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.defaults import LOW_COVERAGE_THRESHOLD, MIN_RUNS, RANKING_LENGTH
from binwright.functions.numeric import is_below, comparable
from binwright.operators.rankings import priority_order, get_priority_bins
from binwright.plans.skew import lookup_join
from binwright.plans.staging import create_local_dataframe, stage
from binwright.schema import NAME_COLUMNS


def sweep_coverage_thresholds(bins: DataFrame, step_pct: int = 5) -> DataFrame:
    """Compute the bin count, run count and weight share that would be under-covered at each threshold.

    Bins are pre-aggregated into buckets by the lowest threshold they fall below, so only the buckets are exploded.
    """
    thresholds = list(range(step_pct, 101, step_pct))
    coverage = comparable("avg_coverage_before")
    lowest_unmet_threshold = F.coalesce(
        *(F.when(coverage < pct / 100, pct) for pct in thresholds)
    )
    buckets = bins.groupBy(lowest_unmet_threshold.alias("low_from")).agg(
        F.count("*").alias("bins"),
        F.sum("record_count").alias("runs"),
        F.sum("avg_bin_weight").alias("weight"),
    )
    # A placeholder bucket keeps every threshold in the output when the input is empty.
    empty_bucket = create_local_dataframe(bins.sparkSession, [(0,)], "bins bigint")
    is_low = F.col("low_from") <= F.col("threshold_pct")
    low_totals = {
        name: F.zeroifnull(F.sum(F.when(is_low, F.col(name))))
        for name in ("bins", "runs", "weight")
    }
    return (
        buckets.unionByName(empty_bucket, allowMissingColumns=True)
        .withColumn("threshold_pct", F.explode(F.lit(thresholds)))
        .groupBy("threshold_pct")
        .agg(
            low_totals["bins"].alias("low_bins"),
            low_totals["runs"].alias("low_runs"),
            F.try_divide(low_totals["bins"], F.sum("bins")).alias("bin_share"),
            F.try_divide(low_totals["weight"], F.sum("weight")).alias("weight_share"),
        )
    )


def roll_up_by_scope(
    bins: DataFrame, threshold: float = LOW_COVERAGE_THRESHOLD
) -> DataFrame:
    """Roll up coverage along the dotted bin name hierarchy: ``A.B.C`` belongs to scopes ``''``, ``A`` and ``A.B``."""
    coverage = F.col("avg_coverage_before")
    weight = F.col("avg_bin_weight")
    scopes = bins.withColumn(
        "depth",
        F.explode(F.sequence(F.lit(0), F.regexp_count("bin_name", F.lit(r"\.")))),
    )
    return scopes.groupBy(
        "depth", F.expr("substring_index(bin_name, '.', depth)").alias("scope_name")
    ).agg(
        F.count("*").alias("bin_count"),
        F.sum("record_count").alias("run_count"),
        F.count_if(is_below(coverage, threshold)).alias("low_bins"),
        F.try_divide(F.sum(coverage * weight), F.sum(weight)).alias(
            "weighted_coverage"
        ),
        F.sum("avg_weighted_priority").alias("total_priority"),
        F.min(F.struct(*priority_order()))["bin_name"].alias("worst_bin"),
    )


def find_regressing_pairs(runs: DataFrame, min_runs: int = MIN_RUNS) -> DataFrame:
    """Find seeds that lower a bin's coverage over repeated runs, with their mean improvement on other bins."""
    pairs = stage(
        runs.groupBy(*NAME_COLUMNS).agg(
            F.count("*").alias("run_count"),
            F.count_if(is_below("improvement", 0)).alias("losing_runs"),
            F.avg("improvement").alias("avg_improvement"),
            F.min("improvement").alias("worst_improvement"),
            F.avg("weighted_improvement").alias("avg_weighted_imp"),
            F.sum("improvement").alias("gain"),
        )
    )
    seed_totals = pairs.groupBy("seed").agg(
        F.sum("run_count").alias("seed_runs"), F.sum("gain").alias("seed_gain")
    )
    regressing_pairs = pairs.filter(
        (F.col("run_count") >= min_runs) & is_below("avg_improvement", 0)
    )
    other_bins_improvement = F.try_divide(
        F.col("seed_gain") - F.col("gain"), F.col("seed_runs") - F.col("run_count")
    )
    enriched = lookup_join(regressing_pairs, seed_totals, ["seed"]).withColumn(
        "elsewhere_improvement", other_bins_improvement
    )
    return enriched.drop("gain", "seed_runs", "seed_gain")


def build_seed_bin_matrix(
    runs: DataFrame, bins: DataFrame, top_n: int = RANKING_LENGTH
) -> DataFrame:
    """Pivot each seed's mean improvement on the priority bins into columns ``bin_1`` onward; null for pairs with no runs."""
    pivot_columns = [f"bin_{rank}" for rank in range(1, top_n + 1)]
    top_bins = get_priority_bins(bins, top_n).select(
        "bin_name", F.concat(F.lit("bin_"), "rank").alias("heading")
    )
    pivoted = (
        runs.join(F.broadcast(top_bins), "bin_name")
        .groupBy("seed")
        .pivot("heading", pivot_columns)
        .avg("improvement")
    )
    return pivoted.select(
        "seed",
        F.size(F.array_compact(F.array(*pivot_columns))).alias("bins_tried"),
        *pivot_columns,
    )
