"""Streaming aggregations over the run feed. State has a fixed size per key, and late runs are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.defaults import (
    LOW_COVERAGE_THRESHOLD,
    MIN_RUNS,
    STRONG_IMPROVEMENT_THRESHOLD,
)
from binwright.functions.columns import alias_columns, any_of
from binwright.functions.numeric import is_above, is_below
from binwright.functions.times import HOUR, elapsed_time, period_start
from binwright.operators.feed import standardize_runs
from binwright.operators.statistics import (
    BIN_REPORT_STATISTICS,
    SEED_STATISTICS,
    build_aggregates,
    reliability,
)
from binwright.operators.validation import missing_checks, value_checks
from binwright.schema import MEASURE_COLUMNS, NAME_COLUMNS
from binwright.streaming.feed import FeedStream


def compute_feed_health(stream: FeedStream) -> DataFrame:
    """Count deliveries, distinct runs, and late, undated, incomplete and invalid runs per hour received."""
    hour_start = period_start("received_at", HOUR).alias("hour_start")
    run_flags = {
        "run_count": F.lit(True),
        "late_runs": elapsed_time("finished_at", "received_at") > HOUR,
        "undated_runs": F.isnull("finished_at"),
        "incomplete_runs": any_of(missing_checks().values()),
        "invalid_runs": any_of(value_checks().values()),
    }
    flags_df = stream.deliveries().select(hour_start, F.lit(True).alias("deliveries"))
    flags_df = flags_df.unionByName(
        stream.runs().select(hour_start, *alias_columns(run_flags)),
        allowMissingColumns=True,
    )
    counts = (F.count_if(name).alias(name) for name in ("deliveries", *run_flags))
    return stream.upsert(flags_df.groupBy("hour_start").agg(*counts), ["hour_start"])


def build_bin_report(
    stream: FeedStream, threshold: float = LOW_COVERAGE_THRESHOLD
) -> DataFrame:
    """Build the bin report over all runs received so far, flagging low-coverage bins with ``is_low``."""
    bin_stats_df = (
        standardize_runs(stream.runs())
        .groupBy("bin_name")
        .agg(*build_aggregates(BIN_REPORT_STATISTICS))
    )
    return stream.upsert(
        bin_stats_df.withColumn("is_low", is_below("avg_coverage_before", threshold)),
        ["bin_name"],
    )


def compute_seed_reliability(
    stream: FeedStream,
    min_runs: int = MIN_RUNS,
    strong_threshold: float = STRONG_IMPROVEMENT_THRESHOLD,
) -> DataFrame:
    """Compute improvement mean, standard deviation and reliability for seeds with at least ``min_runs`` fully measured runs."""
    stat_names = ("run_count", "avg_improvement", "std_improvement", "avg_weighted_imp")
    seed_stats_df = (
        standardize_runs(stream.runs())
        .filter("weighted_improvement IS NOT NULL")
        .groupBy("seed")
        .agg(*build_aggregates({name: SEED_STATISTICS[name] for name in stat_names}))
        .filter(F.col("run_count") >= min_runs)
        .withColumn("weighted_reliability", reliability("avg_weighted_imp"))
        .withColumn("is_strong", is_above("avg_improvement", strong_threshold))
    )
    return stream.upsert(seed_stats_df, ["seed"])


def compute_coverage_windows(
    stream: FeedStream, window_duration: str = "7 days", slide_duration: str = "1 day"
) -> DataFrame:
    """Aggregate coverage and improvement per bin over sliding event-time windows on ``finished_at``."""
    aggregates = {
        "run_count": F.count("*"),
        "avg_coverage_before": F.avg("coverage_before"),
        "avg_improvement": F.avg("improvement"),
        "best_coverage_after": F.max("coverage_after"),
    }
    windowed_df = (
        standardize_runs(stream.runs())
        .groupBy(F.window("finished_at", window_duration, slide_duration), "bin_name")
        .agg(*alias_columns(aggregates))
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "bin_name",
            *aggregates,
        )
    )
    return stream.upsert(windowed_df, ["window_start", "bin_name"])


def get_latest_pair_state(stream: FeedStream) -> DataFrame:
    """Return the last run to finish for each seed and bin. ``max`` is idempotent, so no deduplication is needed."""
    latest_df = (
        standardize_runs(stream.deliveries())
        .filter("finished_at IS NOT NULL")
        .groupBy(*NAME_COLUMNS)
        .agg(F.max(F.struct("finished_at", "run_id", *MEASURE_COLUMNS)).alias("run"))
        .select(
            *NAME_COLUMNS,
            *(f"run.{name}" for name in (*MEASURE_COLUMNS, "run_id", "finished_at")),
        )
    )
    return stream.upsert(latest_df, NAME_COLUMNS)
