"""Data quality audits that report what cleaning changed and how reliable the cleaned data is."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.functions.columns import any_of, named_struct
from binwright.functions.names import normalize_name
from binwright.functions.numeric import clamp_min, clamp
from binwright.operators.cleaning import clean_typed_runs, repaired_measures
from binwright.operators.validation import (
    count_row_occurrences,
    cast_run_columns,
    value_checks,
)
from binwright.plans.staging import create_local_dataframe
from binwright.schema import MEASURE_COLUMNS, NAME_COLUMNS, RUN_COLUMNS


@cache
def audit_notes() -> dict[str, Column]:
    """Return the occurrence count and repair flags that ``aggregate_audit_counts`` needs per distinct raw row."""
    checks = value_checks()
    return {
        "_copies": F.col("_copies"),
        "_before_clamped": checks["out_of_range", "coverage_before"],
        "_after_clamped": checks["out_of_range", "coverage_after"],
        "_weights_fixed": checks["negative", "bin_weight"],
        "_hits_capped": F.col("hits") > clamp_min("times_executed", 1.0),
    }


def aggregate_audit_counts(flagged_rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the audit counts and any ``extra_aggs`` over deduplicated rows with the ``audit_notes`` columns."""
    raw_row_count = F.zeroifnull(F.sum("_copies"))
    return flagged_rows.agg(
        raw_row_count.alias("raw_rows"),
        (raw_row_count - F.count("*")).alias("duplicates_dropped"),
        *(
            F.count_if(flag).alias(flag.removeprefix("_"))
            for flag in audit_notes()
            if flag != "_copies"
        ),
        F.count("*").alias("clean_rows"),
        *extra_aggs,
    )


def audit_cleaning(raw: DataFrame) -> DataFrame:
    """Return a single row counting the duplicates dropped and the distinct rows affected by each repair."""
    return aggregate_audit_counts(
        count_row_occurrences(cast_run_columns(raw)).withColumns(audit_notes())
    )


def find_name_variants(raw: DataFrame) -> DataFrame:
    """Return each normalized name that differs from at least one raw value, with all of its raw spellings.

    Rows are pre-aggregated by spelling, so ``collect_list`` holds one entry per spelling rather than per row.
    """
    is_normalized = F.col("spelling").eqNullSafe(F.col("clean_name"))
    return (
        cast_run_columns(raw)
        .unpivot([], list(NAME_COLUMNS), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .count()
        .withColumn("clean_name", normalize_name("spelling"))
        .groupBy("column_name", "clean_name")
        .agg(
            F.sort_array(F.collect_list("spelling")).alias("spellings"),
            F.sum("count").alias("row_count"),
            F.sum(F.when(~is_normalized, F.col("count"))).alias("changed_rows"),
        )
        .filter("changed_rows > 0")
    )


def measure_missing_hits_impact(raw: DataFrame) -> DataFrame:
    """Compare per-bin hits and hit rate when missing hits assume a 100% hit rate versus median imputation."""
    measures = repaired_measures() | {
        "filled_hits": repaired_measures(fill_missing_hits=True)["hits"]
    }
    runs = clean_typed_runs(
        cast_run_columns(raw), measures, notes={"_hits_missing": F.isnull("hits")}
    )
    return runs.groupBy("bin_name").agg(
        F.count("*").alias("run_count"),
        F.count_if("_hits_missing").alias("missing_hits"),
        F.avg(clamp(F.col("hits") / F.col("times_executed"))).alias("default_hit_rate"),
        F.avg(clamp(F.col("filled_hits") / F.col("times_executed"))).alias(
            "filled_hit_rate"
        ),
        F.sum("hits").alias("default_total_hits"),
        F.sum("filled_hits").alias("filled_total_hits"),
    )


def assess_bin_data_quality(raw: DataFrame) -> DataFrame:
    """Count imputed and corrected runs per bin, and compute the coverage and hit rate of the unmodified runs.

    None of these metrics depend on imputed values, so no medians are computed.
    """
    change_flags = (
        F.col(name) != repaired for name, repaired in repaired_measures().items()
    )
    is_imputed = any_of(map(F.isnull, MEASURE_COLUMNS))
    is_corrected = F.coalesce(any_of(change_flags), F.lit(False))
    is_intact = ~(is_imputed | is_corrected)
    coverage, hits, executions = (
        F.when(is_intact, F.col(name))
        for name in ("coverage_before", "hits", "times_executed")
    )
    return (
        count_row_occurrences(cast_run_columns(raw))
        .groupBy(normalize_name("bin_name").alias("bin_name"))
        .agg(
            F.sum("_copies").alias("raw_rows"),
            F.count("*").alias("run_count"),
            F.count_if(is_imputed).alias("filled_runs"),
            F.count_if(is_corrected).alias("corrected_runs"),
            (F.count_if(is_intact) / F.count("*")).alias("intact_share"),
            F.avg(coverage).alias("intact_coverage"),
            (F.sum(hits) / F.sum(executions)).alias("intact_hit_rate"),
        )
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute row, null and distinct counts and a checksum (sum of values or string lengths) per run column.

    Matching profiles are strong evidence that a table was copied without data loss.
    """
    null_text = F.lit(None).cast("string")
    structs = [
        named_struct(
            column_name=F.lit(name), text=name, number=F.length(name).cast("double")
        )
        for name in NAME_COLUMNS
    ]
    structs += [
        named_struct(column_name=F.lit(name), text=null_text, number=name)
        for name in MEASURE_COLUMNS
    ]
    value_counts = (
        cast_run_columns(raw)
        .select(F.inline(F.array(*structs)))
        .groupBy("column_name", "text", "number")
        .count()
    )
    # Zero-count rows keep every column in the profile even when the input is empty.
    zero_counts = create_local_dataframe(
        raw.sparkSession,
        [(name, 0) for name in RUN_COLUMNS],
        "column_name string, count bigint",
    )
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("number"), F.col("count"))).alias("null_count"),
            F.count("number").alias("distinct_count"),
            F.zeroifnull(F.sum(F.col("number") * F.col("count"))).alias("checksum"),
        )
    )
