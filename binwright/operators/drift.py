"""Detect drift between historical and new runs, in per-bin coverage and in each measure's distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binwright.defaults import LOW_COVERAGE_THRESHOLD
from binwright.functions.columns import named_struct
from binwright.functions.numeric import clamp_min, is_below, comparable
from binwright.operators.feed import standardize_runs
from binwright.operators.validation import cast_run_columns

# Conventional thresholds for the population stability index (PSI).
PSI_STABLE_THRESHOLD = 0.1
PSI_SHIFTED_THRESHOLD = 0.25

_RATE_COLUMNS = ("coverage_before", "coverage_after", "improvement")
_AMOUNT_COLUMNS = ("hits", "total", "bin_weight", "times_executed")


def detect_coverage_drift(
    history_runs: DataFrame,
    new_runs: DataFrame,
    threshold: float = LOW_COVERAGE_THRESHOLD,
) -> DataFrame:
    """Compare each bin's historical and new coverage, and classify it as new, idle, unmeasured, closed, reopened or unchanged."""
    is_history = F.col("past")
    coverage = F.col("coverage_before")
    was_low = is_below("history_coverage", threshold)
    is_low = is_below("feed_coverage", threshold)
    status = (
        F.when(F.col("history_runs") == 0, "new")
        .when(F.col("feed_runs") == 0, "idle")
        .when(was_low.isNull() | is_low.isNull(), "unmeasured")
        .when(was_low & is_low, "still_low")
        .when(was_low, "closed")
        .when(is_low, "reopened")
        .otherwise("still_covered")
    )
    return (
        _union_history_and_new_runs(
            history_runs, new_runs, "bin_name", "coverage_before"
        )
        .groupBy("bin_name")
        .agg(
            F.count_if(is_history).alias("history_runs"),
            F.count_if(~is_history).alias("feed_runs"),
            F.avg(F.when(is_history, coverage)).alias("history_coverage"),
            F.avg(F.when(~is_history, coverage)).alias("feed_coverage"),
        )
        .withColumn("status", status)
    )


def detect_measure_drift(raw_history: DataFrame, new_runs: DataFrame) -> DataFrame:
    """Compute each measure's population stability index and classify it as ``stable``, ``drifting`` or ``shifted``.

    Nulls are not imputed on either side, as the medians would concentrate in one bucket. Additive
    smoothing adds 0.5 to both counts of every non-empty bucket to keep the index finite.
    """
    histograms = _build_histograms(
        _union_history_and_new_runs(
            standardize_runs(cast_run_columns(raw_history).distinct()),
            new_runs,
            *_RATE_COLUMNS,
            *_AMOUNT_COLUMNS,
        )
    )
    smoothed_counts = {
        f"{source}_share": F.col(source) + 0.5 for source in ("history", "feed")
    }
    shares = {
        name: count / F.sum(count).over(Window.partitionBy("column_name"))
        for name, count in smoothed_counts.items()
    }
    history_share, feed_share = map(F.col, shares)
    status = (
        F.when(F.least("history_values", "feed_values") == 0, "unmeasured")
        .when(is_below("stability_index", PSI_STABLE_THRESHOLD), "stable")
        .when(is_below("stability_index", PSI_SHIFTED_THRESHOLD), "drifting")
        .otherwise("shifted")
    )
    return (
        histograms.withColumns(shares)
        .groupBy("column_name")
        .agg(
            F.sum("history").alias("history_values"),
            F.sum("feed").alias("feed_values"),
            F.sum(
                (feed_share - history_share) * F.ln(feed_share / history_share)
            ).alias("stability_index"),
        )
        .withColumn("status", status)
    )


def _union_history_and_new_runs(
    history_runs: DataFrame, new_runs: DataFrame, *columns: str
) -> DataFrame:
    return history_runs.select(*columns, F.lit(True).alias("past")).union(
        new_runs.select(*columns, F.lit(False))
    )


def _build_histograms(runs: DataFrame) -> DataFrame:
    """Count rates in buckets of width 0.05 and amounts in log2 buckets, of which there are at most about a thousand."""
    scaled_columns = {name: F.col(name) * 20 for name in _RATE_COLUMNS} | {
        name: F.log2(1 + clamp_min(name, 0.0)) for name in _AMOUNT_COLUMNS
    }
    bucket_structs = (
        named_struct(column_name=F.lit(name), band=F.floor(comparable(value)))
        for name, value in scaled_columns.items()
    )
    return (
        runs.select(F.inline(F.array(*bucket_structs)), "past")
        .filter("band IS NOT NULL")
        .groupBy("column_name", "band")
        .agg(
            F.count_if("past").alias("history"),
            F.count_if(~F.col("past")).alias("feed"),
        )
    )
