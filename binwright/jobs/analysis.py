"""Jobs that analyze coverage and seed performance in the run history."""

from pyspark.sql import DataFrame, SparkSession

from binwright.defaults import (
    LOW_COVERAGE_THRESHOLD,
    MIN_RUNS,
    RANKING_LENGTH,
    STRONG_IMPROVEMENT_THRESHOLD,
    TOP_PAIRS,
)
from binwright.jobs.folders import job, load_keyed_history, load_run_history
from binwright.operators import bootstrap, estimates, insights, rankings, statistics


@job
def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned run with its improvement, gap, priority, hit rates and efficiency."""
    return load_run_history(spark, data_dir).runs.drop("run_key")


@job
def bin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage, gap, weight, priority and effort for each bin."""
    return statistics.build_bin_report(_load_bin_statistics(spark, data_dir))


@job
def bin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bin's typical run, which the recommender uses as its baseline state."""
    return statistics.build_bin_profile(_load_bin_statistics(spark, data_dir))


@job
def seed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report improvement, standard deviation, bins exercised and reliability for each seed."""
    return statistics.compute_seed_statistics(load_run_history(spark, data_dir).runs)


@job
def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for each observed seed-bin pair."""
    return statistics.compute_pair_statistics(load_run_history(spark, data_dir).runs)


@job
def coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the run history in a single row."""
    runs_df = load_run_history(spark, data_dir).runs
    return statistics.summary(
        runs_df,
        runs_df.select("bin_name").distinct(),
        runs_df.select("seed").distinct(),
    )


@job
def low_coverage_bins(
    spark: SparkSession,
    data_dir: str,
    threshold: float = LOW_COVERAGE_THRESHOLD,
    count: int = RANKING_LENGTH,
) -> DataFrame:
    """Return the lowest-coverage bins below the threshold, regardless of weight."""
    return rankings.get_low_coverage_bins(
        _load_bin_statistics(spark, data_dir), threshold, count
    )


@job
def priority_bins(
    spark: SparkSession, data_dir: str, count: int = RANKING_LENGTH
) -> DataFrame:
    """Return the highest-priority bins, ranked by coverage gap times criticality."""
    return rankings.get_priority_bins(_load_bin_statistics(spark, data_dir), count)


@job
def best_seeds(
    spark: SparkSession,
    data_dir: str,
    min_runs: int = MIN_RUNS,
    count: int = RANKING_LENGTH,
) -> DataFrame:
    """Return the seeds with the most reliable weighted improvement."""
    return rankings.get_best_seeds(seed_report(spark, data_dir), min_runs, count)


@job
def top_pairs(spark: SparkSession, data_dir: str, count: int = TOP_PAIRS) -> DataFrame:
    """Return the seed-bin pairs with the highest mean improvement."""
    return rankings.get_top_pairs(pair_features(spark, data_dir), count)


@job
def strong_seeds(
    spark: SparkSession, data_dir: str, threshold: float = STRONG_IMPROVEMENT_THRESHOLD
) -> DataFrame:
    """Return the seeds whose mean improvement exceeds the threshold, along with their count."""
    return rankings.get_strong_seeds(seed_report(spark, data_dir), threshold)


@job
def best_historical_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed with the highest historical improvement for each bin."""
    return rankings.get_best_seed_per_bin(pair_features(spark, data_dir))


@job
def priority_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bins under both priority definitions, with the cumulative share of total priority."""
    return rankings.rank_bins_by_priority(load_run_history(spark, data_dir).bins)


@job
def priority_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each bin's priority to assess rank stability."""
    return bootstrap.bootstrap_priority_intervals(
        load_keyed_history(spark, data_dir).runs
    )


@job
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and weight of under-covered bins at thresholds from 5 to 100 percent."""
    return insights.sweep_coverage_thresholds(_load_bin_statistics(spark, data_dir))


@job
def scope_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up coverage along the dotted bin name hierarchy, from cover points to blocks to the whole design."""
    return insights.roll_up_by_scope(_load_bin_statistics(spark, data_dir))


@job
def regressing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seeds that reduce a bin's coverage over repeated runs and compare their performance on other bins."""
    return insights.find_regressing_pairs(load_run_history(spark, data_dir).runs)


@job
def seed_bin_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each seed's mean improvement into one column per priority bin."""
    runs_df = load_run_history(spark, data_dir).runs
    return insights.build_seed_bin_matrix(
        runs_df, statistics.compute_bin_statistics(runs_df)
    )


@job
def approx_improvement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seed's lower, median and upper improvement quantiles to show risk not captured by the mean."""
    return estimates.approx_improvement_quantiles(
        load_run_history(spark, data_dir).runs
    )


def _load_bin_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return statistics.compute_bin_statistics(load_run_history(spark, data_dir).runs)
