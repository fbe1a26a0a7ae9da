"""Batch analysis of the run feed: new runs with an ID and timestamps, delivered at least once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.defaults import RANKING_LENGTH
from binwright.functions.times import utc_date
from binwright.operators.cleaning import normalized_names, repaired_measures
from binwright.operators.rankings import priority_order
from binwright.operators.statistics import with_metrics
from binwright.operators.validation import require_columns, cast_run_columns
from binwright.plans.ordering import top_n_per_group
from binwright.plans.staging import stage, stage_small
from binwright.schema import RUN_COLUMNS

FEED_COLUMNS = ("run_id", "finished_at", "received_at", *RUN_COLUMNS)

_BIN_DAY_KEYS = ["run_day", "bin_name"]


def cast_feed_columns(feed: DataFrame) -> DataFrame:
    """Select the feed columns and cast the run columns, without deduplicating or repairing values."""
    require_columns(feed, FEED_COLUMNS)
    return cast_run_columns(feed).select(*FEED_COLUMNS)


def standardize_runs(runs: DataFrame) -> DataFrame:
    """Repair measures, normalize names and add metrics to typed runs. Nulls are not imputed and propagate to the metrics."""
    return with_metrics(runs.withColumns(normalized_names() | repaired_measures()))


def clean_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate and standardize a feed. Redelivered runs are exact duplicates."""
    return standardize_runs(cast_feed_columns(feed).distinct())


def rank_daily_priority_bins(
    new_runs: DataFrame, top_n: int = RANKING_LENGTH
) -> DataFrame:
    """Return the top priority bins per UTC day, with their rank among all bins on the previous day."""
    daily_stats = stage(
        new_runs.filter("finished_at IS NOT NULL AND weighted_priority IS NOT NULL")
        .groupBy(utc_date("finished_at").alias("run_day"), "bin_name")
        .agg(
            F.count("*").alias("run_count"),
            F.avg("weighted_priority").alias("avg_weighted_priority"),
        )
    )
    top_bins = stage_small(
        top_n_per_group(daily_stats, ["run_day"], priority_order(), top_n)
    )
    return top_bins.join(
        _compute_previous_day_ranks(top_bins, daily_stats), _BIN_DAY_KEYS, "left"
    ).select(
        "run_day",
        "rank",
        "bin_name",
        "run_count",
        "avg_weighted_priority",
        "previous_rank",
    )


def _compute_previous_day_ranks(
    top_bins: DataFrame, daily_stats: DataFrame
) -> DataFrame:
    """Compute each top bin's previous-day rank by counting the bins ranked at or above it, avoiding a per-day sort."""
    sort_key = F.struct(*priority_order()).alias("standing")
    previous_day = daily_stats.select(
        F.date_add("run_day", 1).alias("run_day"), "bin_name", sort_key
    )
    top_bin_sort_keys = stage_small(
        previous_day.join(top_bins, _BIN_DAY_KEYS, "left_semi")
    )
    return (
        previous_day.select("run_day", F.col("standing").alias("rival"))
        .join(top_bin_sort_keys, "run_day")
        .groupBy(*_BIN_DAY_KEYS)
        .agg(F.count_if(F.col("rival") <= F.col("standing")).alias("previous_rank"))
    )
