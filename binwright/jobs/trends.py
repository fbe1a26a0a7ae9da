"""Batch jobs for drift detection, backtesting and incremental statistics on the feed of recent runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from binwright.jobs.folders import (
    read_input_table,
    job,
    output_path,
    load_run_history,
    read_validated_runs,
)
from binwright.operators import backtests, drift, estimates, feed, statistics, untried
from binwright.operators.incremental import PairStatisticsStore


@job
def coverage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bin's recent and historical coverage, including new and inactive bins."""
    return drift.detect_coverage_drift(
        load_run_history(spark, data_dir).runs, _load_feed_runs(spark, data_dir)
    )


@job
def measure_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's distribution drift between the training history and recent runs."""
    return drift.detect_measure_drift(
        read_validated_runs(spark, data_dir), _load_feed_runs(spark, data_dir)
    )


@job
def historical_seed_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether each bin's best historical seed sustained its improvement and outperformed other seeds."""
    pair_stats_df = statistics.compute_pair_statistics(
        load_run_history(spark, data_dir).runs
    )
    return backtests.backtest_historical_seeds(
        pair_stats_df, _load_feed_runs(spark, data_dir)
    )


@job
def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest history-based recommendations on recent runs, comparing predicted and actual improvement by rank."""
    recommendations_df = untried.recommend_everywhere(load_run_history(spark, data_dir))
    return backtests.backtest_recommendations(
        recommendations_df, _load_feed_runs(spark, data_dir)
    )


@job
def daily_priority_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the priority bins for each day and include each bin's rank on the previous day."""
    return feed.rank_daily_priority_bins(_load_feed_runs(spark, data_dir))


@job
def approx_exploration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of seeds, bins and pairs, plus the cumulative distinct pair count."""
    return estimates.approx_exploration_counts(
        read_input_table(spark, data_dir, "run_feed")
    )


@job
def incremental_pair_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Incrementally update the stored pair statistics in daily batches and return them.

    The latest day may receive more data between calls. Set ``through`` to stop at a day known to be complete.
    """
    store = PairStatisticsStore(
        spark, output_path(spark, output_dir, "pair_statistics")
    )
    store.catch_up(read_input_table(spark, data_dir, "run_feed"), through)
    return store.read()


def _load_feed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.clean_feed(read_input_table(spark, data_dir, "run_feed"))
