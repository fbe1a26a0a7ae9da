"""Detect when a bin's coverage falls below the threshold or recovers.

A late run can change whether the next run is a crossing, so all readings are persisted, along with each
bin's daily first and last readings and its latest coverage. All but the latest coverage are partitioned
by day. Each batch recomputes the affected days and the day-to-day transitions from its earliest day
onward, without reading earlier partitions, and retracts crossings that are no longer valid.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from binwright.defaults import LOW_COVERAGE_THRESHOLD
from binwright.functions.columns import double_lit
from binwright.functions.times import utc_date
from binwright.operators.feed import standardize_runs
from binwright.plans.ordering import with_lag
from binwright.plans.skew import lookup_join
from binwright.plans.staging import run_concurrently, stage, stage_with_metrics
from binwright.schema import NAME_COLUMNS
from binwright.sources.tables import UpsertTable
from binwright.streaming.feed import FeedStream

_BIN_DAY_KEYS = ["bin_name", "run_day"]
_READING_SCHEMA = "struct<finished_at: timestamp, run_id: bigint, seed: string, coverage_after: double>"
_DAY_SCHEMA = f"bin_name string, run_day date, opening {_READING_SCHEMA}, closing {_READING_SCHEMA}, previous_coverage double"
_BIN_SCHEMA = "bin_name string, last_coverage double"
_CROSSING_SCHEMA = (
    "run_id bigint, bin_name string, seed string, finished_at timestamp, direction string, "
    "previous_coverage double, coverage_after double, run_day date"
)


def detect_threshold_crossings(
    stream: FeedStream, threshold: float = LOW_COVERAGE_THRESHOLD
) -> DataFrame:
    """Return the runs whose coverage crossed the threshold relative to the previous run of the same bin."""
    spark = stream.spark
    incoming_df = (
        standardize_runs(stream.runs())
        .filter("finished_at IS NOT NULL AND coverage_after IS NOT NULL")
        .select(
            "run_id",
            *NAME_COLUMNS,
            "finished_at",
            "coverage_after",
            utc_date("finished_at").alias("run_day"),
        )
    )

    def open_table(
        name: str,
        schema: str,
        keys: list[str],
        partition_column: str | None = "run_day",
        **options,
    ) -> UpsertTable:
        path = f"{stream.folder}/{name}"
        return UpsertTable(
            spark,
            path,
            StructType.fromDDL(schema),
            keys,
            divided_by=partition_column,
            **options,
        )

    # Each reading is written only once, so no deduplication is needed on read.
    readings_table = open_table(
        "readings", incoming_df.schema.toDDL(), ["run_id"], combine=lambda df: df
    )
    daily_table = open_table("day_ends", _DAY_SCHEMA, _BIN_DAY_KEYS)
    bin_state_table = open_table(
        "bin_ends", _BIN_SCHEMA, ["bin_name"], partition_column=None
    )
    crossings_table = open_table("table", _CROSSING_SCHEMA, ["run_day", "run_id"])

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_df, (batch_days,) = stage_with_metrics(batch_df, F.collect_set("run_day"))
        is_recent = F.col("run_day") >= min(batch_days, default=date.max)
        affected_df, daily_df = batch_df, _get_daily_open_close(batch_df).withColumn(
            "carried", double_lit(None)
        )
        if crossings_table.parts:
            affected_keys_df = stage(batch_df.select(*_BIN_DAY_KEYS).distinct())
            stored_readings_df = readings_table.read(before=batch_id).filter(
                F.col("run_day").isin(batch_days)
            )
            affected_df = stage(
                batch_df.unionByName(
                    lookup_join(
                        stored_readings_df, affected_keys_df, _BIN_DAY_KEYS, "left_semi"
                    )
                )
            )
            recent_days_df = daily_table.read(before=batch_id).filter(is_recent)
            bin_state_df = bin_state_table.read(before=batch_id)
            daily_df = _with_stored_days(
                _get_daily_open_close(affected_df),
                recent_days_df,
                bin_state_df,
                affected_keys_df,
            )
        lagged_daily_df = stage(_with_previous_day_coverage(daily_df))
        last_coverage = F.max_by("closing.coverage_after", "run_day").alias(
            "last_coverage"
        )
        intraday_df, *_ = run_concurrently(
            spark,
            lambda: with_lag(
                affected_df,
                _BIN_DAY_KEYS,
                ["finished_at", "run_id"],
                "coverage_after",
                "previous_coverage",
            ),
            lambda: readings_table.apply(batch_id, batch_df),
            lambda: daily_table.apply(batch_id, lagged_daily_df),
            lambda: bin_state_table.apply(
                batch_id, lagged_daily_df.groupBy("bin_name").agg(last_coverage)
            ),
        )
        cross_day_df = lagged_daily_df.select(
            *_BIN_DAY_KEYS, "opening.*", "previous_coverage"
        )
        transitions_df = intraday_df.unionByName(cross_day_df).filter(
            "previous_coverage IS NOT NULL"
        )
        crossings_table.apply(
            batch_id,
            _diff_crossings(
                transitions_df, crossings_table.read().filter(is_recent), threshold
            ),
        )

    stream.for_each_batch(incoming_df, "append", crossings_table.has, write_batch)
    return crossings_table.read().filter("direction IS NOT NULL").drop("run_day")


def _get_daily_open_close(readings_df: DataFrame) -> DataFrame:
    reading = F.struct("finished_at", "run_id", "seed", "coverage_after")
    return readings_df.groupBy(*_BIN_DAY_KEYS).agg(
        F.min(reading).alias("opening"), F.max(reading).alias("closing")
    )


def _with_stored_days(
    updated_days_df: DataFrame,
    recent_days_df: DataFrame,
    bin_state_df: DataFrame,
    affected_keys_df: DataFrame,
) -> DataFrame:
    """Merge the affected bins' updated and stored recent days, adding the coverage ``carried`` forward from earlier days.

    ``carried`` is the coverage preceding the bin's first stored recent day or, if there is no such day, its latest coverage.
    """
    bins_df = affected_keys_df.select("bin_name").distinct()
    stored_df = stage(recent_days_df.join(bins_df, "bin_name", "left_semi"))
    first_days_df = stored_df.groupBy("bin_name").agg(
        F.min(F.struct("run_day", "previous_coverage")).alias("first")
    )
    carried_coverage = F.when(F.isnull("first"), F.col("last_coverage")).otherwise(
        F.col("first.previous_coverage")
    )
    baseline_df = bin_state_df.join(bins_df, "bin_name", "left_semi").join(
        first_days_df, "bin_name", "left"
    )
    daily_df = updated_days_df.unionByName(
        stored_df.join(affected_keys_df, _BIN_DAY_KEYS, "left_anti").drop(
            "previous_coverage"
        )
    )
    return daily_df.join(
        baseline_df.select("bin_name", carried_coverage.alias("carried")),
        "bin_name",
        "left",
    )


def _with_previous_day_coverage(daily_df: DataFrame) -> DataFrame:
    """Add ``previous_coverage``, the closing coverage of the bin's preceding day, falling back to ``carried``."""
    previous_close = F.lag("closing.coverage_after").over(
        Window.partitionBy("bin_name").orderBy("run_day")
    )
    return daily_df.withColumn(
        "previous_coverage", F.coalesce(previous_close, "carried")
    ).drop("carried")


def _diff_crossings(
    transitions_df: DataFrame, stored_df: DataFrame, threshold: float
) -> DataFrame:
    """Return new and updated crossings, plus tombstones (null ``direction``) for retracted ones."""
    was_low = F.col("previous_coverage") < threshold
    is_low = F.col("coverage_after") < threshold
    classified_df = transitions_df.withColumn(
        "direction",
        F.when(is_low & ~was_low, "fell").when(was_low & ~is_low, "recovered"),
    )
    crossed_from = F.when(F.isnotnull("direction"), F.col("previous_coverage"))
    existing_df = stored_df.select("run_id", crossed_from.alias("known"))
    return classified_df.join(existing_df, "run_id", "left").filter(
        ~crossed_from.eqNullSafe(F.col("known"))
    )
