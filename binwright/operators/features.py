"""Feature engineering for predicting the improvement of historical, new and candidate runs."""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.functions.columns import alias_columns
from binwright.functions.names import normalize_name
from binwright.operators.history import History
from binwright.operators.statistics import PAIR_STATISTICS, run_metrics, typical_run
from binwright.operators.validation import cast_run_columns
from binwright.plans.ordering import with_row_number
from binwright.plans.skew import (
    can_broadcast,
    find_hot_keys,
    lookup_join,
    nested_lookup_join,
    salted_join,
    repartition_small_input,
)
from binwright.plans.staging import run_concurrently, row_count, stage, stage_small
from binwright.schema import NAME_COLUMNS

TARGETS_PER_BLOCK = 256

ENCODED_COLUMNS = ("seed_encoded", "bin_name_encoded")
RUN_FEATURES = (
    "coverage_before",
    "coverage_gap",
    "bin_weight",
    "weighted_priority",
    "hits",
    "total",
    "times_executed",
    "hit_rate_computed",
    "hit_rate_consistency",
    "total_hit_rate",
)
# Bin and seed feature names, mapped to their source statistic columns.
BIN_FEATURES = {
    "bin_avg_coverage": "avg_coverage_before",
    "bin_std_coverage": "std_coverage_before",
    "bin_avg_weight": "avg_bin_weight",
    "bin_total_hits": "total_hits",
    "bin_total_exec": "total_executions",
    "bin_record_count": "record_count",
}
SEED_FEATURES = {
    "seed_avg_improvement": "avg_improvement",
    "seed_std_improvement": "std_improvement",
    "seed_max_improvement": "max_improvement",
    "seed_run_count": "run_count",
    "seed_avg_weighted_imp": "avg_weighted_imp",
    "seed_avg_exec_efficiency": "avg_exec_efficiency",
    "seed_total_hits": "total_hits",
    "seed_total_exec": "total_exec",
    "seed_bins_covered": "bins_covered",
}

# The 32 model inputs, in order.
FEATURES = (
    *ENCODED_COLUMNS,
    *RUN_FEATURES,
    *BIN_FEATURES,
    *SEED_FEATURES,
    *PAIR_STATISTICS,
)


def encode_names(raw_runs: DataFrame) -> DataFrame:
    """Label-encode the normalized seed and bin names as consecutive integers from 0, in code point order."""
    runs = cast_run_columns(raw_runs)

    def encode_column(column: str) -> DataFrame:
        names = runs.select(normalize_name(column).alias("clean_name")).distinct()
        return with_row_number(names, ["clean_name"], "code", start=0).select(
            F.lit(column).alias("column_name"), "*"
        )

    seeds, bins = run_concurrently(
        raw_runs.sparkSession,
        lambda: encode_column("seed"),
        lambda: encode_column("bin_name"),
    )
    return seeds.unionByName(bins)


def select_bin_features(bins: DataFrame) -> DataFrame:
    """Select the bin-level features from the bin statistics."""
    return bins.select(
        "bin_name",
        *alias_columns(BIN_FEATURES | {"bin_avg_improvement": "avg_improvement"}),
        *_get_encoded_columns(bins)
    )


def select_seed_features(seeds: DataFrame) -> DataFrame:
    """Select the seed-level features from the seed statistics."""
    return seeds.select(
        "seed", *alias_columns(SEED_FEATURES), *_get_encoded_columns(seeds)
    )


def with_features(
    runs: DataFrame,
    bins: DataFrame,
    seeds: DataFrame,
    pairs: DataFrame,
    new_runs: bool = False,
) -> DataFrame:
    """Join historical statistics to runs that already have metrics, and add ``pair_seen``.

    Unseen pairs get default values; the features of an unknown seed or bin are null.
    Hot keys are read from the statistics, or counted from ``runs`` when ``new_runs`` is set.
    """
    enriched = runs
    for lookup, join_keys, count_column in (
        (pairs, NAME_COLUMNS, "seedbin_count"),
        (select_bin_features(bins), ["bin_name"], "bin_record_count"),
        (select_seed_features(seeds), ["seed"], "seed_run_count"),
    ):
        if can_broadcast(lookup):
            enriched = enriched.join(F.broadcast(lookup), list(join_keys), "left")
        else:
            hot_keys = (
                find_hot_keys(runs, join_keys)
                if new_runs
                else find_hot_keys(lookup, join_keys, count_column)
            )
            enriched = salted_join(enriched, lookup, join_keys, "left", hot_keys)
    return with_unseen_pair_defaults(enriched)


def with_unseen_pair_defaults(df: DataFrame) -> DataFrame:
    """Flag rows with pair statistics as ``pair_seen``. Default the rest to zero improvement and their bin's mean hits and executions."""
    defaults = {
        "seedbin_avg_improvement": 0.0,
        "seedbin_count": 0,
        "seedbin_avg_hits": F.col("bin_total_hits") / F.col("bin_record_count"),
        "seedbin_avg_exec": F.col("bin_total_exec") / F.col("bin_record_count"),
        "seedbin_weighted_imp": 0.0,
    }
    is_seen = F.isnotnull("seedbin_count")
    pair_columns = {
        name: F.when(is_seen, F.col(name)).otherwise(default)
        for name, default in defaults.items()
    }
    return df.withColumns(pair_columns | {"pair_seen": is_seen})


def build_history_features(
    history: History, required_features: Collection[str] = FEATURES
) -> DataFrame:
    """Return historical runs with at least the ``required_features``. The features partly leak each run's own label.

    Seed statistics that are too large to broadcast are joined to the pairs, which are far fewer than the runs.
    The runs are thus shuffled at most once, with the label as their only metric; the others are derived after the joins.
    """
    if {*ENCODED_COLUMNS, *BIN_FEATURES}.isdisjoint(required_features):
        bin_features, seeds, pairs = (
            None,
            history.prepare("seeds", "pairs").seeds,
            history.pairs,
        )
    else:
        bins, seeds, pairs = history.statistics(
            with_codes=not set(ENCODED_COLUMNS).isdisjoint(required_features)
        )
        bin_features = select_bin_features(bins)
    seed_features = select_seed_features(seeds)
    derived_metrics = {
        name: metric for name, metric in run_metrics().items() if name != "improvement"
    }
    runs = history.runs.drop(*derived_metrics)
    can_broadcast_seeds = can_broadcast(seed_features)
    pair_features = (
        pairs
        if can_broadcast_seeds
        else lookup_join(pairs, seed_features, ["seed"], rows="seed_bins_covered")
    )

    if can_broadcast_seeds and all(
        lookup is None or can_broadcast(lookup) for lookup in (pairs, bin_features)
    ):
        enriched = lookup_join(runs, pairs, NAME_COLUMNS)
        enriched = (
            enriched
            if bin_features is None
            else lookup_join(enriched, bin_features, ["bin_name"])
        )
    elif bin_features is None:
        enriched = salted_join(
            runs,
            pair_features,
            NAME_COLUMNS,
            "left",
            find_hot_keys(pairs, NAME_COLUMNS, "seedbin_count"),
        )
    else:
        enriched = nested_lookup_join(
            runs,
            bin_features,
            pair_features,
            ("bin_name", "seed"),
            ("bin_record_count", "seedbin_count"),
        )
    return (
        lookup_join(enriched, seed_features, ["seed"])
        if can_broadcast_seeds
        else enriched
    ).withColumns(derived_metrics)


def build_feature_table(history: History) -> DataFrame:
    """Return each historical run with its metrics, its bin, seed and pair statistics, and its encoded names."""
    return build_history_features(history).select(
        *history.runs.columns,
        *BIN_FEATURES,
        "bin_avg_improvement",
        *SEED_FEATURES,
        *PAIR_STATISTICS,
        *ENCODED_COLUMNS
    )


def build_candidate_features(
    history: History, targets: DataFrame, with_codes: bool = True
) -> DataFrame:
    """Build the features of a typical run for every known seed on every known bin in ``targets``.

    Target bins are hashed into blocks of bounded size. Each (seed, block) row is joined to its pair statistics,
    then exploded over the block's bin profiles. Seeds and pairs are read once, and candidates are never shuffled.
    """
    bins, seeds, pairs = history.statistics(with_codes)
    target_bins = stage_small(
        bins.join(targets.select("bin_name"), "bin_name", "left_semi")
    )
    block_count = max(math.ceil(row_count(target_bins) / TARGETS_PER_BLOCK), 1)
    block_id = (
        F.pmod(F.xxhash64("bin_name"), F.lit(block_count)).cast("int").alias("block")
    )
    bin_profiles = target_bins.select(
        "bin_name",
        *_get_encoded_columns(target_bins),
        *typical_run(),
        *alias_columns(BIN_FEATURES)
    )
    blocks = stage(
        bin_profiles.groupBy(block_id).agg(
            F.collect_list(F.struct(*bin_profiles.columns)).alias("targets")
        )
    )
    map_entries = F.collect_list(F.struct("bin_name", F.struct(*PAIR_STATISTICS)))
    pair_maps = (
        filter_pairs_by_bins(pairs, target_bins)
        .groupBy("seed", block_id)
        .agg(F.map_from_entries(map_entries).alias("tried"))
    )

    seed_features = select_seed_features(seeds)
    seed_blocks = seed_features.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    )
    candidates = (
        lookup_join(
            repartition_small_input(seed_blocks, "seed", "block").join(
                pair_maps, ["seed", "block"], "left"
            ),
            blocks,
            ["block"],
        )
        .select(*seed_features.columns, "tried", F.inline("targets"))
        .withColumn("pair", F.try_element_at("tried", "bin_name"))
        .select(*seed_features.columns, *bin_profiles.columns, "pair.*")
    )
    feature_columns = [name for name in FEATURES if name in candidates.columns]
    return with_unseen_pair_defaults(candidates).select(
        "bin_name", "seed", *feature_columns
    )


def filter_pairs_by_bins(pairs: DataFrame, bins: DataFrame) -> DataFrame:
    """Filter the pair statistics to the bins in ``bins``, a subset of the bin statistics."""
    return lookup_join(pairs, bins.select("bin_name"), ["bin_name"], "left_semi")


def _get_encoded_columns(statistics: DataFrame) -> list[str]:
    return [name for name in ENCODED_COLUMNS if name in statistics.columns]
