"""Sessionize each seed's runs, starting a new session after an inactivity gap.

A session window would sort all runs of a hot seed in one task and keep its set of bins in one state
row. Instead, the stream pre-aggregates runs by seed, bin and a time slot as long as the gap. Runs in
the same slot always share a session, so sessionization needs at most one row per seed and slot.

Partial aggregates and sessions are both partitioned by day. For each seed in a batch, only sessions that
end within one gap of the batch's runs or later are rebuilt, and only the days they span are read.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from binwright.functions.times import MINUTE, elapsed_time, period_start, utc_date
from binwright.operators.feed import standardize_runs
from binwright.plans.skew import lookup_join
from binwright.plans.staging import run_concurrently, stage, stage_with_metrics
from binwright.sources.tables import UpsertTable
from binwright.streaming.feed import FeedStream

SESSION_GAP_MINUTES = 30

_PARTIAL_AGGREGATE_KEYS = ["day", "seed", "slot", "bin_name"]
# Sessions are partitioned by their end date.
_SESSION_KEYS = ["day", "seed", "first_finish", "last_finish"]
_SESSION_SCHEMA = (
    "seed string, first_finish timestamp, last_finish timestamp, run_count bigint, bin_count bigint, "
    "executions double, weighted_gain double, day date"
)


def compute_seed_sessions(
    stream: FeedStream, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return each session's time range, run and bin counts, executions and weighted gain. A late run can merge two sessions."""
    spark, gap = stream.spark, gap_minutes * MINUTE
    partials_df = _pieces(standardize_runs(stream.runs()), gap).withColumn(
        "day", utc_date("slot")
    )
    partials_table = UpsertTable(
        spark,
        f"{stream.folder}/pieces",
        partials_df.schema,
        _PARTIAL_AGGREGATE_KEYS,
        divided_by="day",
    )
    schema = StructType.fromDDL(_SESSION_SCHEMA)
    sessions_table = UpsertTable(
        spark, f"{stream.folder}/table", schema, _SESSION_KEYS, divided_by="day"
    )

    def filter_affected_rows(
        stored_df: DataFrame, starts_df: DataFrame, lookback: int
    ) -> DataFrame:
        """For each seed in ``starts_df``, return stored rows ending at most ``lookback`` before its earliest ``first_finish``."""
        cutoffs_df = starts_df.groupBy("seed").agg(F.min("first_finish").alias("since"))
        cutoffs_df, (first_day,) = stage_with_metrics(
            cutoffs_df, F.min(utc_date("since"))
        )
        recent_df = stored_df.filter(
            F.col("day") >= first_day - timedelta(days=1, minutes=gap_minutes)
        )
        return (
            lookup_join(recent_df, cutoffs_df, ["seed"], "inner")
            .filter(elapsed_time("last_finish", "since") <= lookback)
            .drop("since")
        )

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_df = stage(batch_df)
        if not sessions_table.parts or batch_df.isEmpty():
            _, changes_df = run_concurrently(
                spark,
                lambda: partials_table.apply(batch_id, batch_df),
                lambda: _sessionize(batch_df, gap),
            )
        else:
            partials_table.apply(batch_id, batch_df)
            reopened_df = stage(
                filter_affected_rows(
                    _read_current_sessions(sessions_table), batch_df, lookback=gap
                ).select(*_SESSION_KEYS)
            )
            starts_df = reopened_df.unionByName(batch_df.select(*_SESSION_KEYS))
            rebuilt_df = _sessionize(
                stage(
                    filter_affected_rows(partials_table.read(), starts_df, lookback=0)
                ),
                gap,
            )
            # A reopened session that is not rebuilt with the same time range gets a tombstone (a row with null counts).
            changes_df = rebuilt_df.join(reopened_df, _SESSION_KEYS, "full")
        sessions_table.apply(batch_id, changes_df)

    stream.for_each_batch(partials_df, "update", sessions_table.has, write_batch)
    return _read_current_sessions(sessions_table).drop("day")


def _read_current_sessions(sessions_table: UpsertTable) -> DataFrame:
    return sessions_table.read().filter("run_count IS NOT NULL")


def _sessionize(partials_df: DataFrame, gap: int) -> DataFrame:
    time_bounds = (
        F.min("first_finish").alias("first_finish"),
        F.max("last_finish").alias("last_finish"),
    )
    seed_window = Window.partitionBy("seed").orderBy("slot")
    slots_df = (
        partials_df.groupBy("seed", "slot")
        .agg(*time_bounds, F.count("*").alias("pieces"))
        .withColumn(
            "after_pause",
            elapsed_time(F.lag("last_finish").over(seed_window), "first_finish") > gap,
        )
        .select(
            "seed",
            "slot",
            "pieces",
            F.count_if("after_pause").over(seed_window).alias("launch"),
        )
    )
    return (
        lookup_join(partials_df, stage(slots_df), ["seed", "slot"], rows="pieces")
        .groupBy("seed", "launch")
        .agg(
            *time_bounds,
            F.sum("runs").alias("run_count"),
            F.count_distinct("bin_name").alias("bin_count"),
            F.zeroifnull(F.sum("executions")).alias("executions"),
            F.zeroifnull(F.sum("weighted_gain")).alias("weighted_gain"),
        )
        .withColumn("day", utc_date("last_finish"))
        .drop("launch")
    )


def _pieces(runs: DataFrame, gap: int) -> DataFrame:
    return (
        runs.filter("finished_at IS NOT NULL")
        .groupBy("seed", period_start("finished_at", gap).alias("slot"), "bin_name")
        .agg(
            F.min("finished_at").alias("first_finish"),
            F.max("finished_at").alias("last_finish"),
            F.count("*").alias("runs"),
            F.sum("times_executed").alias("executions"),
            F.sum("weighted_improvement").alias("weighted_gain"),
        )
    )
