"""Build full and compact reports for a batch of requests."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from binwright import __version__
from binwright.defaults import CV_STD, RANKING_LENGTH, TOP_PAIRS
from binwright.functions.columns import double_lit, collect_sorted_list, named_struct
from binwright.functions.numeric import round_half_up
from binwright.operators import rankings, statistics
from binwright.operators.features import FEATURES
from binwright.operators.history import History
from binwright.operators.records import request_records
from binwright.operators.scoring import Scorer, confidence_band
from binwright.operators.targets import under_threshold, with_defaults
from binwright.plans.ordering import top_n_rows
from binwright.plans.staging import run_concurrently, stage_small
from binwright.schema import exported_name

COMPACT_BINS = 3
COMPACT_SEEDS = 2

_SUMMARY_FIELDS = (
    "total_bins",
    "total_seeds",
    "total_records",
    "avg_coverage_before",
    "avg_coverage_after",
    "avg_improvement",
    "total_hits",
    "total_executions",
    "avg_bin_weight",
)
_COMPACT_SUMMARY_FIELDS = (
    "avg_coverage_before",
    "avg_coverage_after",
    "avg_improvement",
)
_METRICS = ("mae", "rmse", "r2", "baseline_r2", "cv_r2_mean", "cv_r2_std")
_RANKINGS = (
    "low_coverage_bins",
    "weakest_bins_by_weighted_priority",
    "best_seeds_global",
    "seed_bin_matrix_sample",
)


@dataclass(frozen=True)
class ModelCard:
    """Metadata and evaluation metrics for the scorer used in a report."""

    name: str
    cv_std: float = CV_STD
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    importances: Mapping[str, float] = field(default_factory=dict)
    trees: int | None = None


def build_overview(
    history: History, ranking_length: int = RANKING_LENGTH, compact_only: bool = False
) -> DataFrame:
    """Return one row with the summary and rankings shared by all reports, before per-request limits and rounding."""
    bin_stats, seed_stats, pair_stats = history.statistics()
    ranking_dfs = {
        "weakest_bins_by_weighted_priority": rankings.get_priority_bins(
            bin_stats, ranking_length
        ),
        "best_seeds_global": rankings.get_best_seeds(seed_stats, count=ranking_length),
    }
    if not compact_only:
        ranking_dfs["low_coverage_bins"] = top_n_rows(
            statistics.build_bin_report(bin_stats),
            rankings.coverage_order(),
            ranking_length,
        )
        ranking_dfs["seed_bin_matrix_sample"] = rankings.get_top_pairs(pair_stats)
    fields = _COMPACT_SUMMARY_FIELDS if compact_only else _SUMMARY_FIELDS
    summary = statistics.summary(history.runs, bin_stats, seed_stats).select(*fields)
    return stage_small(
        summary.withColumns(
            {name: _ranking_to_array(ranking) for name, ranking in ranking_dfs.items()}
        )
    )


def build_full_reports(
    history: History,
    requests: DataFrame,
    scorer: Scorer,
    model_card: ModelCard,
    ranking_length: int = RANKING_LENGTH,
    compact_only: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the full report for each request and a second DataFrame with one row per bin record in those reports.

    Rankings and automatic bin selection are capped at ``ranking_length``, regardless of per-request limits. If
    ``compact_only`` is set, sections that ``compact`` does not read are omitted.
    """
    history.prepare("bins", "seeds", "pairs")
    overview, records = run_concurrently(
        history.spark,
        lambda: build_overview(history, ranking_length, compact_only),
        lambda: request_records(
            history, requests, scorer, model_card.cv_std, ranking_length
        ),
    )
    max_bins = F.col("max_bins_output")
    max_pairs = F.least(
        max_bins.cast("bigint") * F.col("max_seeds_per_bin"), F.lit(TOP_PAIRS)
    ).cast("int")

    def format_ranking(name: str) -> Column:
        items = under_threshold(name) if name == "low_coverage_bins" else F.col(name)
        top_items = F.slice(
            items, 1, max_pairs if name == "seed_bin_matrix_sample" else max_bins
        )
        return F.transform(
            top_items,
            lambda item: _round_float_fields(
                item, overview.schema[name].dataType.elementType
            ),
        ).alias(name)

    records_by_request = records.groupBy("request_id").agg(
        collect_sorted_list("record", "target_order").alias("records")
    )
    reports = (
        with_defaults(requests)
        .join(records_by_request, "request_id", "left")
        .withColumn("shared", overview.select(F.struct("*")).scalar())
        .select("*", "shared.*")
        .select(
            "request_id",
            *(name for name in _SUMMARY_FIELDS if name in overview.columns),
            *(format_ranking(name) for name in _RANKINGS if name in overview.columns),
            F.lit(model_card.name).alias("model_name"),
            F.lit(model_card.trees).cast("int").alias("model_trees"),
            _to_double_map(model_card.metrics).alias("model_metrics"),
            _to_double_map(model_card.importances).alias("feature_importances"),
            F.coalesce("records", F.array()).alias("bin_recommendations"),
            F.lit(__version__).alias("pipeline_version"),
        )
    )
    return reports, records


def to_export_schema(full_reports: DataFrame) -> DataFrame:
    """Rename ranking fields, features and metrics for JSON export, following the naming used in run files."""

    def rename_struct_fields(name: str) -> Column:
        field_names = full_reports.schema[name].dataType.elementType.names
        return F.transform(
            name,
            lambda item: named_struct(
                **{
                    exported_name(field_name): item[field_name]
                    for field_name in field_names
                }
            ),
        )

    def rename_map_keys(name: str, known_keys: Sequence[str]) -> Column:
        key_mapping = F.map_from_arrays(
            F.lit(list(known_keys)), F.lit(list(map(exported_name, known_keys)))
        )
        return F.transform_keys(
            name, lambda key, _: F.coalesce(F.try_element_at(key_mapping, key), key)
        )

    keys_by_column = {"model_metrics": _METRICS, "feature_importances": FEATURES}
    return full_reports.withColumns(
        {name: rename_struct_fields(name) for name in _RANKINGS}
        | {
            name: rename_map_keys(name, known_keys)
            for name, known_keys in keys_by_column.items()
        }
    )


def compact(full_reports: DataFrame) -> DataFrame:
    """Convert full reports to the compact dashboard format, including the next best action."""
    priority_bins = F.slice("weakest_bins_by_weighted_priority", 1, COMPACT_BINS)
    first_records = F.slice("bin_recommendations", 1, COMPACT_BINS)
    records_with_recommendations = F.filter(
        first_records, lambda record: F.size(record["recommendations"]) > 0
    )
    return full_reports.select(
        "request_id",
        F.struct(*_COMPACT_SUMMARY_FIELDS).alias("summary"),
        F.transform(priority_bins, _compact_bin).alias("priority_bins"),
        F.transform(records_with_recommendations, _compact_recommendation).alias(
            "recommendations"
        ),
        F.transform(
            F.slice("best_seeds_global", 1, COMPACT_SEEDS), _compact_seed
        ).alias("top_seeds"),
        _get_next_best_action(F.col("bin_recommendations")).alias("next_best_action"),
    )


def to_requested_format(full_reports: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each report in its requested format. Columns of the other format are null and omitted from JSON output."""
    compact_requests = with_defaults(requests).filter("compact_output")
    compact_df = compact(full_reports.join(compact_requests, "request_id", "left_semi"))
    full_df = to_export_schema(
        full_reports.join(compact_requests, "request_id", "left_anti")
    )
    return full_df.unionByName(compact_df, allowMissingColumns=True)


def _compact_bin(report: Column) -> Column:
    metric_names = (
        "coverage_before",
        "coverage_gap",
        "bin_weight",
        "weighted_priority",
    )
    return named_struct(
        bin_name=report["bin_name"],
        **{name: report[f"avg_{name}"] for name in metric_names},
    )


def _compact_seed(report: Column) -> Column:
    return named_struct(seed=report["seed"], avg_improvement=report["avg_improvement"])


def _compact_recommendation(record: Column) -> Column:
    top_recommendation = F.get(record["recommendations"], 0)
    return named_struct(
        bin_name=record["bin_name"],
        coverage_before=record["coverage_before"],
        weighted_priority=record["weighted_priority"],
        recommended_seed=top_recommendation["seed"],
        predicted_improvement=top_recommendation["predicted_improvement"],
        predicted_coverage_after=top_recommendation["predicted_coverage_after"],
        confidence=confidence_band(top_recommendation["confidence_score"]),
    )


def _get_next_best_action(records: Column) -> Column:
    """Return the top seed of the first highest-priority record. If there is none, all fields are null (``{}`` in JSON)."""
    max_priority = F.array_max(records["weighted_priority"])
    top_record = F.get(
        F.filter(
            records, lambda record: record["weighted_priority"].eqNullSafe(max_priority)
        ),
        0,
    )
    top_recommendation = F.get(top_record["recommendations"], 0)
    return named_struct(
        bin=F.when(top_recommendation.isNotNull(), top_record["bin_name"]),
        seed=top_recommendation["seed"],
        expected_gain=top_recommendation["predicted_improvement"],
    )


def _round_float_fields(item: Column, schema: StructType) -> Column:
    float_fields = {
        struct_field.name
        for struct_field in schema
        if isinstance(struct_field.dataType, DoubleType)
    }
    return named_struct(
        **{
            name: round_half_up(item[name]) if name in float_fields else item[name]
            for name in schema.names
        }
    )


def _ranking_to_array(ranking: DataFrame) -> Column:
    return ranking.agg(
        collect_sorted_list(F.struct(*ranking.drop("rank").columns), "rank")
    ).scalar()


def _to_double_map(values: Mapping[str, float | None]) -> Column:
    entries = (
        literal
        for name, value in values.items()
        for literal in (F.lit(name), double_lit(value))
    )
    return F.create_map(*entries).cast("map<string,double>")
