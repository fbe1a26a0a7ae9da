"""Clean raw runs into the table used by all downstream analysis.

The cleaning rules are order-dependent:

1. Deduplicate rows on all columns.
2. Clamp rates, weights and counts to their valid ranges.
3. Cap hits at the execution count.
4. Impute nulls with the exact median per raw bin name, falling back to the global median.
5. Normalize names. Any duplicates this creates are kept.

Every row is shuffled once. Non-skewed bins are partitioned by name, so a single task deduplicates
each bin and computes its medians. Skewed bins, measured as too large for one task, are partitioned
by row instead. Their medians, like the global medians, are computed from histograms.
"""

import json
from collections.abc import Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from binwright.functions.columns import alias_columns, double_lit, quoted, named_struct
from binwright.functions.names import normalize_name
from binwright.functions.numeric import clamp_min, clamp
from binwright.operators.validation import count_row_occurrences, cast_run_columns
from binwright.plans import skew
from binwright.plans.medians import compute_exact_medians
from binwright.plans.staging import stage, stage_with_metrics
from binwright.schema import MEASURE_COLUMNS, NAME_COLUMNS, RUN_COLUMNS
from binwright.sources import filesystem

MAX_TASK_BIN_ROWS = 1_000_000

# Skewed-bin and global medians are computed in one pass, keyed by scope.
_ALL_RUNS_SCOPE = "all"
_BIN_SCOPE_PREFIX = "bin:"


class Medians(NamedTuple):
    """Imputation values: one ``by_bin`` row per raw bin name, and each measure's ``overall`` median."""

    by_bin: DataFrame
    overall: dict[str, float | None]

    def write(self, path: str) -> None:
        """Write the medians to a directory."""
        self.by_bin.write.parquet(f"{path}/bin_medians")
        overall_json = json.dumps(self.overall, indent=2)
        filesystem.write_text(
            self.by_bin.sparkSession, f"{path}/overall_medians.json", overall_json
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Medians":
        """Read the medians from a directory."""
        overall = json.loads(
            filesystem.read_text(spark, f"{path}/overall_medians.json")
        )
        return cls(spark.read.parquet(f"{path}/bin_medians"), overall)


@cache
def repaired_measures(fill_missing_hits: bool = False) -> dict[str, Column]:
    """Return expressions applying rules 2 and 3 to each measure. They are row-wise, so they also work on streams.

    Null hits default to the execution count, unless ``fill_missing_hits`` leaves them null for imputation.
    """
    executions = clamp_min("times_executed", 1.0)
    hits = F.least(clamp_min("hits", 0.0), executions)
    return {
        "hits": F.when(F.isnotnull("hits"), hits) if fill_missing_hits else hits,
        "total": F.col("total"),
        "coverage_before": clamp("coverage_before"),
        "coverage_after": clamp("coverage_after"),
        "bin_weight": clamp_min("bin_weight", 0.0),
        "times_executed": executions,
    }


@cache
def normalized_names() -> dict[str, Column]:
    """Return expressions that normalize the seed and bin names (rule 5)."""
    return {name: normalize_name(name) for name in NAME_COLUMNS}


def clean_runs(raw_runs: DataFrame, fill_missing_hits: bool = False) -> DataFrame:
    """Apply all five rules. Extra columns are part of the deduplication key and are returned unchanged."""
    return clean_typed_runs(
        cast_run_columns(raw_runs), repaired_measures(fill_missing_hits)
    )


def clean_typed_runs(
    runs: DataFrame,
    measures: Mapping[str, Column],
    notes: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Clean typed runs, evaluating the given expressions on each distinct raw row and its ``_copies`` count.

    Nulls in ``measures`` are imputed; ``notes`` columns are passed through unchanged.
    """
    passthrough_columns = {
        name: quoted(name) for name in runs.columns if name not in RUN_COLUMNS
    } | dict(notes or {})
    bin_window = Window.partitionBy("bin_name")
    has_bin_name = F.isnotnull("bin_name")
    bin_fill_values = {
        f"_{name}_fill": F.when(
            value.isNull() & has_bin_name, F.median(value).over(bin_window)
        )
        for name, value in measures.items()
    }
    deduplicated, has_skewed_bins = _deduplicate_runs(
        runs,
        alias_columns(normalized_names() | dict(measures) | passthrough_columns),
        alias_columns(bin_fill_values),
    )
    deduplicated, null_counts = stage_with_metrics(
        deduplicated,
        *(F.count_if(F.coalesce(name, f"_{name}_fill").isNull()) for name in measures),
    )

    # Build histograms only for measures that still have nulls after imputing with non-skewed bin medians.
    measures_with_nulls, global_medians = [
        name for name, count in zip(measures, null_counts, strict=True) if count
    ], {}
    if measures_with_nulls:
        skewed_medians, global_medians = _compute_histogram_medians(
            deduplicated, measures_with_nulls
        )
        if has_skewed_bins:
            deduplicated = skew.lookup_join(
                deduplicated, skewed_medians, ["_large_bin"]
            )

    def impute_measure(name: str) -> Column:
        skewed_fill_columns = (
            [f"_large.{name}"]
            if has_skewed_bins and name in measures_with_nulls
            else []
        )
        return F.coalesce(
            name,
            f"_{name}_fill",
            *skewed_fill_columns,
            double_lit(global_medians.get(name)),
        ).alias(name)

    return deduplicated.select(
        *NAME_COLUMNS, *map(impute_measure, measures), *map(quoted, passthrough_columns)
    )


def compute_medians(raw_runs: DataFrame) -> Medians:
    """Compute the imputation medians (rule 4). ``collect_list`` is limited to non-skewed bins, whose size has been checked."""
    deduplicated = stage(
        _deduplicate_runs(
            cast_run_columns(raw_runs),
            [F.col("bin_name"), *alias_columns(repaired_measures())],
        )[0]
    )
    skewed_medians, global_medians = _compute_histogram_medians(
        deduplicated, MEASURE_COLUMNS
    )
    is_non_skewed = F.isnull("_large_bin")
    by_bin = (
        deduplicated.filter("bin_name IS NOT NULL")
        .groupBy("bin_name")
        .agg(
            F.count("*").alias("run_count"),
            *(F.count(name).alias(f"{name}_count") for name in MEASURE_COLUMNS),
            *(
                F.sort_array(F.collect_list(F.when(is_non_skewed, F.col(name)))).alias(
                    name
                )
                for name in MEASURE_COLUMNS
            ),
        )
        .join(
            skewed_medians.withColumnRenamed("_large_bin", "bin_name"),
            "bin_name",
            "left",
        )
        .withColumns(
            {
                f"{name}_median": F.coalesce(f"_large.{name}", _median_of_sorted(name))
                for name in MEASURE_COLUMNS
            }
        )
    )
    return Medians(by_bin.drop("_large", *MEASURE_COLUMNS), global_medians)


def build_imputation_table(raw_runs: DataFrame) -> DataFrame:
    """Return the imputation medians (rule 4) and their value counts per raw bin name and measure."""
    by_bin, global_medians = compute_medians(raw_runs)
    measure_structs = (
        named_struct(
            column_name=F.lit(name),
            value_count=f"{name}_count",
            missing_count=F.col("run_count") - F.col(f"{name}_count"),
            bin_median=f"{name}_median",
            global_median=double_lit(global_medians[name]),
        )
        for name in MEASURE_COLUMNS
    )
    unpivoted = by_bin.select("bin_name", F.inline(F.array(*measure_structs)))
    return unpivoted.withColumn("fill_value", F.coalesce("bin_median", "global_median"))


def clean_new_runs(runs: DataFrame, medians: Medians) -> DataFrame:
    """Apply rules 2 to 5 to typed runs, imputing nulls with medians precomputed from other runs."""
    by_bin = medians.by_bin.select(
        "bin_name", *(f"{name}_median" for name in MEASURE_COLUMNS)
    )
    imputed_measures = {
        name: F.coalesce(value, f"{name}_median", double_lit(medians.overall[name]))
        for name, value in repaired_measures().items()
    }
    cleaned = skew.lookup_join(runs, by_bin, ["bin_name"]).withColumns(
        normalized_names() | imputed_measures
    )
    return cleaned.select(*map(quoted, runs.columns))


def deduplicate_and_split_skewed_bins(
    runs: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the deduplicated rows of non-skewed bins, partitioned by bin, and those of skewed bins, if any.

    Bin sizes include duplicates, so a heavily duplicated bin counts as skewed and is combined map-side before the shuffle.
    If too many bins exceed the per-task row limit to inline their keys, all bins are treated as skewed.
    """
    hot_key_counts = dict(
        skew.find_hot_keys(runs, ["bin_name"])
        .orderBy(F.desc("_rows"))
        .limit(skew.MAX_INLINE_KEYS)
        .collect()
    )
    too_many_hot_keys = (
        len(hot_key_counts) == skew.MAX_INLINE_KEYS
        and min(hot_key_counts.values()) > MAX_TASK_BIN_ROWS
    )
    is_skewed = (
        F.lit(True)
        if too_many_hot_keys
        else skew.key_hash_in(["bin_name"], hot_key_counts)
    )
    non_skewed_runs = count_row_occurrences(
        runs.filter(~is_skewed).repartition("bin_name")
    )
    return non_skewed_runs, (
        count_row_occurrences(runs.filter(is_skewed)) if hot_key_counts else None
    )


def _deduplicate_runs(
    runs: DataFrame,
    columns: Sequence[Column],
    non_skewed_columns: Sequence[Column] = (),
) -> tuple[DataFrame, bool]:
    """Return the given columns of the deduplicated runs and whether any bin is skewed. ``_large_bin`` holds a skewed bin's raw name."""
    non_skewed_runs, skewed_runs = deduplicate_and_split_skewed_bins(runs)
    deduplicated = non_skewed_runs.select(
        *columns, *non_skewed_columns, F.lit(None).cast("string").alias("_large_bin")
    )
    if skewed_runs is not None:
        deduplicated = deduplicated.unionByName(
            skewed_runs.select(*columns, F.col("bin_name").alias("_large_bin")),
            allowMissingColumns=True,
        )
    return deduplicated, skewed_runs is not None


def _compute_histogram_medians(
    runs: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return the medians per ``_large_bin`` in the map column ``_large``, and the global medians."""
    scopes = F.array(
        F.lit(_ALL_RUNS_SCOPE), F.concat(F.lit(_BIN_SCOPE_PREFIX), "_large_bin")
    )
    scoped_runs = runs.select(F.explode(scopes).alias("scope"), *measures).filter(
        "scope IS NOT NULL"
    )
    medians = compute_exact_medians(scoped_runs, "scope", measures)
    scope = F.col("scope")
    global_row = medians.filter(scope == _ALL_RUNS_SCOPE).first()
    skewed_medians = medians.filter(scope != _ALL_RUNS_SCOPE).select(
        F.substr(scope, F.lit(len(_BIN_SCOPE_PREFIX) + 1)).alias("_large_bin"),
        F.col("medians").alias("_large"),
    )
    return skewed_medians, {
        name: global_row.medians.get(name) if global_row else None for name in measures
    }


def _median_of_sorted(array_column: str) -> Column:
    size = F.size(array_column)
    return (
        F.get(array_column, ((size - 1) / 2).cast("int")) / 2
        + F.get(array_column, (size / 2).cast("int")) / 2
    )
