"""Data quality checks for raw runs. Fatal findings block downstream processing; warnings report issues that cleaning fixes."""

import logging
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.functions.columns import double_lit, quoted, named_struct
from binwright.functions.numeric import round_half_up
from binwright.plans.staging import create_local_dataframe
from binwright.schema import NAME_COLUMNS, RUN_COLUMNS

log = logging.getLogger(__name__)

# Maps (check name, column name) to a predicate that is true when a run fails the check.
Checks = dict[tuple[str, str], Column]

_FINDING_SCHEMA = (
    "check_name string, column_name string, severity string, n bigint, pct double"
)


class UnusableRunsError(ValueError):
    """Raised on a fatal finding: a required column is missing, or there are no rows."""


@cache
def value_checks() -> Checks:
    """Return the range and consistency checks for non-null values."""
    return {
        ("out_of_range", "coverage_before"): ~F.col("coverage_before").between(0, 1),
        ("out_of_range", "coverage_after"): ~F.col("coverage_after").between(0, 1),
        ("negative", "bin_weight"): F.col("bin_weight") < 0,
        ("negative", "hits"): F.col("hits") < 0,
        ("not_positive", "times_executed"): F.col("times_executed") <= 0,
        ("above_executions", "hits"): F.col("hits") > F.col("times_executed"),
    }


@cache
def missing_checks() -> Checks:
    """Return a null check for each run column."""
    return {("missing", name): F.isnull(name) for name in RUN_COLUMNS}


def missing_columns(df: DataFrame, required: Sequence[str] = RUN_COLUMNS) -> list[str]:
    """Return the required columns missing from ``df``. Its column names are matched case-insensitively, as in Spark."""
    existing_columns = {name.lower() for name in df.columns}
    return [name for name in required if name not in existing_columns]


def require_columns(df: DataFrame, required: Sequence[str] = RUN_COLUMNS) -> None:
    """Raise ``UnusableRunsError`` if any required column is missing."""
    if missing := missing_columns(df, required):
        raise UnusableRunsError(
            f"The runs lack required columns: {', '.join(missing)}."
        )


def require_usable_runs(raw_runs: DataFrame) -> DataFrame:
    """Return the runs unchanged, or raise ``UnusableRunsError`` on a fatal finding."""
    require_columns(raw_runs)
    if raw_runs.isEmpty():
        raise UnusableRunsError("There are no runs.")
    return raw_runs


def cast_run_columns(raw_runs: DataFrame) -> DataFrame:
    """Resolve run columns by name and cast them to string or double, replacing NaN with null. Extra columns come last."""
    require_columns(raw_runs)
    source_names = {name.lower(): name for name in raw_runs.columns}
    extra_columns = (
        quoted(name) for name in raw_runs.columns if name.lower() not in RUN_COLUMNS
    )
    return raw_runs.select(
        *(_cast_run_column(source_names[name]) for name in RUN_COLUMNS), *extra_columns
    )


def count_row_occurrences(runs: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``_copies``. Nulls compare equal."""
    return runs.groupBy(*map(quoted, runs.columns)).agg(F.count("*").alias("_copies"))


def find_duplicate_runs(raw_runs: DataFrame) -> DataFrame:
    """Return the rows that occur more than once before cleaning, with their occurrence count in ``copies``."""
    return (
        count_row_occurrences(cast_run_columns(raw_runs))
        .filter("_copies > 1")
        .withColumnRenamed("_copies", "copies")
    )


def validate(raw_runs: DataFrame) -> DataFrame:
    """Return one row per failed check. If there are fatal findings, only those are returned."""
    fatal_findings = [("missing_column", name) for name in missing_columns(raw_runs)]
    if not fatal_findings and raw_runs.isEmpty():
        fatal_findings = [("empty", "*")]
    if fatal_findings:
        return create_local_dataframe(
            raw_runs.sparkSession,
            [(*finding, "fatal", 0, None) for finding in fatal_findings],
            _FINDING_SCHEMA,
        )
    return summarize_warnings(cast_run_columns(raw_runs)).select(
        "check_name", "column_name", F.lit("warning").alias("severity"), "n", "pct"
    )


def summarize_warnings(runs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the failed checks per group of typed runs, with failure count ``n``, ``row_count`` and percentage ``pct``."""
    return _count_findings(
        count_row_occurrences(runs),
        by,
        copies=F.col("_copies"),
        distinct_rows=F.count("*"),
    )


def log_warnings(raw_runs: DataFrame, distinct_rows: int) -> None:
    """Log validation warnings in a single scan, using the precomputed ``distinct_rows`` count to avoid shuffling the runs."""
    for finding in _count_findings(
        cast_run_columns(raw_runs),
        (),
        copies=F.lit(1),
        distinct_rows=F.lit(distinct_rows),
    ).collect():
        log.warning(
            "%s in %s: %d rows (%.1f%%)",
            finding.check_name,
            finding.column_name,
            finding.n,
            finding.pct,
        )


def row_findings() -> Column:
    """Return a sorted array with a ``check:column`` entry for every check that a typed run fails."""
    checks = value_checks() | missing_checks()
    return F.array_compact(
        F.array(*(F.when(checks[check], ":".join(check)) for check in sorted(checks)))
    )


@cache
def _cast_run_column(written: str) -> Column:
    name, column = written.lower(), F.col(written)
    return (
        column.cast("string")
        if name in NAME_COLUMNS
        else F.nanvl(column.cast("double"), double_lit(None))
    ).alias(name)


def _count_findings(
    runs: DataFrame, by: Sequence[str], copies: Column, distinct_rows: Column
) -> DataFrame:
    counts = {
        check: F.sum(F.when(failed, copies))
        for check, failed in (value_checks() | missing_checks()).items()
    }
    counts["duplicate_rows", "*"] = F.sum(copies) - distinct_rows
    findings = [
        named_struct(check_name=F.lit(check), column_name=F.lit(column), n=n)
        for (check, column), n in counts.items()
    ]
    return (
        runs.groupBy(*by)
        .agg(F.sum(copies).alias("row_count"), F.array(*findings).alias("findings"))
        .select(*by, F.inline("findings"), "row_count")
        .filter("n > 0")
        .withColumn("pct", round_half_up(100.0 * F.col("n") / F.col("row_count"), 1))
    )
