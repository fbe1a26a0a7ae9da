"""Backtests that evaluate history-based recommendations against newer runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.functions.numeric import comparable
from binwright.operators.rankings import get_best_seed_per_bin
from binwright.plans.skew import lookup_join
from binwright.plans.staging import run_concurrently, stage
from binwright.schema import NAME_COLUMNS


def backtest_historical_seeds(
    history_pairs: DataFrame, new_runs: DataFrame
) -> DataFrame:
    """Compare each bin's best historical seed with all other seeds for that bin on newer runs."""
    best_seeds, results = run_concurrently(
        new_runs.sparkSession,
        lambda: stage(
            get_best_seed_per_bin(history_pairs).select(
                "bin_name", "seed", "historical_improvement"
            )
        ),
        lambda: _aggregate_pair_results(new_runs),
    )
    is_best_seed = F.col("seed") == F.col("champion")
    agg_exprs = []
    for prefix, condition in (("seed", is_best_seed), ("other", ~is_best_seed)):
        run_count, gain = (
            F.sum(F.when(condition, F.col(name))) for name in ("runs", "gain")
        )
        agg_exprs += [
            run_count.alias(f"{prefix}_runs"),
            (gain / run_count).alias(f"{prefix}_improvement"),
        ]
    joined = lookup_join(
        results,
        best_seeds.select("bin_name", F.col("seed").alias("champion")),
        ["bin_name"],
        "inner",
    )
    return (
        best_seeds.join(joined.groupBy("bin_name").agg(*agg_exprs), "bin_name", "left")
        .fillna(0, ["seed_runs", "other_runs"])
        .withColumn(
            "still_better",
            comparable("seed_improvement") > comparable("other_improvement"),
        )
    )


def backtest_recommendations(
    recommendations: DataFrame, new_runs: DataFrame
) -> DataFrame:
    """Compare predicted and observed improvement per rank for newer runs that match a recommendation.

    ``lift`` is the average improvement of those runs above the mean of all newer runs on the same bins.
    """
    results = _aggregate_pair_results(new_runs)
    run_count = F.col("runs")
    gain = F.col("gain")
    bin_means = results.groupBy("bin_name").agg(
        (F.sum(gain) / F.sum(run_count)).alias("bin_gain")
    )
    matched = recommendations.join(results, list(NAME_COLUMNS)).join(
        bin_means, "bin_name"
    )
    return matched.groupBy("rank").agg(
        F.count("*").alias("bins_run"),
        F.sum(run_count).alias("run_count"),
        (F.sum(F.col("predicted_improvement") * run_count) / F.sum(run_count)).alias(
            "predicted_improvement"
        ),
        (F.sum(gain) / F.sum(run_count)).alias("observed_improvement"),
        (F.sum(gain - F.col("bin_gain") * run_count) / F.sum(run_count)).alias("lift"),
    )


def _aggregate_pair_results(new_runs: DataFrame) -> DataFrame:
    """Count ``runs`` and sum improvement as ``gain`` per seed-bin pair, excluding runs with null improvement."""
    measured_runs = new_runs.filter("improvement IS NOT NULL")
    return stage(
        measured_runs.groupBy(*NAME_COLUMNS).agg(
            F.count("*").alias("runs"), F.sum("improvement").alias("gain")
        )
    )
