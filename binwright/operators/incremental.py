"""A persisted table of pair statistics, updated incrementally from daily batches of runs."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from binwright.functions.times import utc_date
from binwright.operators.feed import clean_feed
from binwright.operators.statistics import PAIR_MEANS, PAIR_STATISTICS
from binwright.plans.staging import stage_with_metrics, staging_scope
from binwright.schema import NAME_COLUMNS
from binwright.sources import filesystem, tables

# Each mean is stored as a sum and a count, which are additive across batches.
_TOTAL_COLUMN_TYPES = {
    "seedbin_count": "bigint",
    **{f"{column}_sum": "double" for column in PAIR_MEANS.values()},
    **{f"{column}_count": "bigint" for column in PAIR_MEANS.values()},
}
_SCHEMA = "seed string, bin_name string, first_day date, last_day date, " + ", ".join(
    map(" ".join, _TOTAL_COLUMN_TYPES.items())
)


class LateDataError(ValueError):
    """Raised when a feed contains late-arriving runs for a day that is already closed."""


class PairStatisticsStore:
    """Statistics per (seed, bin) pair across all batches applied so far.

    A batch holds all runs received on one UTC day. Complete batches are applied exactly once, oldest first. The latest
    day of a feed may be incomplete, so its totals are stored separately and overwritten until a later day closes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.open_day = f"{path}/open_day"
        self.closed_rows = f"{path}/_CLOSED_ROWS"
        self.table = tables.UpsertTable(
            spark,
            path,
            StructType.fromDDL(_SCHEMA),
            NAME_COLUMNS,
            combine=_merge_totals,
        )

    def apply_delivery(self, day: date, batch: DataFrame) -> None:
        """Upsert the totals of the feed rows received on ``day``, which must be complete."""
        self.table.apply(
            day.toordinal(),
            _aggregate_daily_totals(batch.filter(utc_date("received_at") == day)),
        )

    def catch_up(self, feed: DataFrame, end_date: date | None = None) -> None:
        """Merge all feed rows received after the closed days, in one scan that skips those days.

        If ``end_date`` is given, days up to and including it are treated as complete, and later days are left for another call.
        """
        self._require_closed_days_unchanged(feed)
        totals = _aggregate_daily_totals(
            self.pending(feed).filter(utc_date("received_at") <= (end_date or date.max))
        )
        with staging_scope(self.spark):
            rebalanced = totals.hint("rebalance", "day")
            totals, (days,) = stage_with_metrics(
                rebalanced, F.collect_set("day"), partition_by=["day"]
            )
            totals_by_day = {
                day.toordinal(): totals.filter(F.col("day") == day).drop("day")
                for day in days
            }
            open_day_totals = (
                totals_by_day.pop(max(totals_by_day))
                if totals_by_day and end_date is None
                else None
            )
            self.table.apply_all(totals_by_day)
            if open_day_totals is not None:
                tables.publish(open_day_totals, self.open_day)
        if totals_by_day:
            self._note_closed_rows(feed)

    def pending(self, feed: DataFrame) -> DataFrame:
        """Return the feed rows received after the closed days. Comparing timestamps allows predicate pushdown."""
        return (
            feed.filter(F.col("received_at") >= self._end_of_closed_days())
            if self.table.parts
            else feed
        )

    def read(self) -> DataFrame:
        """Return each pair's run count, its means over non-null values, and its first and last received dates."""
        totals = self.table.read()
        if tables.list_commits(self.spark, self.open_day):
            open_day_totals = tables.read_published(self.spark, self.open_day)
            if self.table.parts:
                open_day_totals = open_day_totals.filter(
                    F.col("last_day") >= self._end_of_closed_days().date()
                )
            totals = _merge_totals(totals.unionByName(open_day_totals))
        means = {
            name: F.try_divide(f"{column}_sum", f"{column}_count")
            for name, column in PAIR_MEANS.items()
        }
        return totals.withColumns(means).select(
            *NAME_COLUMNS, *PAIR_STATISTICS, "first_day", "last_day"
        )

    def _end_of_closed_days(self) -> datetime:
        return datetime.combine(
            date.fromordinal(self.table.parts[-1].number + 1), time.min, UTC
        )

    def _count_closed_rows(self, feed: DataFrame) -> int:
        """Count the rows in closed days without scanning them; the feed's total count comes from file footers."""
        return feed.count() - self.pending(feed).count()

    def _note_closed_rows(self, feed: DataFrame) -> None:
        filesystem.write_text_atomically(
            self.spark, self.closed_rows, str(self._count_closed_rows(feed))
        )

    def _require_closed_days_unchanged(self, feed: DataFrame) -> None:
        """Raise on late data. Closed days are rescanned only if their row count grew, to distinguish new runs from redeliveries."""
        if not self.table.parts:
            return
        count_files = filesystem.glob_paths(
            self.spark, filesystem.escape_glob(self.closed_rows)
        )
        recorded_count = (
            int(filesystem.read_text(self.spark, self.closed_rows))
            if count_files
            else 0
        )
        if (current_count := self._count_closed_rows(feed)) > recorded_count:
            closed_day_runs = feed.filter(
                F.col("received_at") < self._end_of_closed_days()
            )
            (applied_count,) = (
                self.table.read().agg(F.zeroifnull(F.sum("seedbin_count"))).first()
            )
            if (
                late_count := closed_day_runs.select("run_id").distinct().count()
                - applied_count
            ) > 0:
                raise LateDataError(
                    f"{late_count} runs arrived for days that are closed in {self.table.path}."
                )
        if current_count != recorded_count:
            self._note_closed_rows(feed)


def _aggregate_daily_totals(feed: DataFrame) -> DataFrame:
    return (
        clean_feed(feed)
        .groupBy(*NAME_COLUMNS, utc_date("received_at").alias("day"))
        .agg(
            F.count("*").alias("seedbin_count"),
            *(F.sum(column).alias(f"{column}_sum") for column in PAIR_MEANS.values()),
            *(
                F.count(column).alias(f"{column}_count")
                for column in PAIR_MEANS.values()
            ),
        )
        .withColumns({"first_day": F.col("day"), "last_day": F.col("day")})
    )


def _merge_totals(rows: DataFrame) -> DataFrame:
    date_range_aggs = (
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )
    return rows.groupBy(*NAME_COLUMNS).agg(
        *date_range_aggs, *(F.sum(name).alias(name) for name in _TOTAL_COLUMN_TYPES)
    )
