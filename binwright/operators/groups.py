"""Analysis of the seed-bin graph: connected components and near-duplicate seeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.defaults import MIN_RUNS, STRONG_IMPROVEMENT_THRESHOLD
from binwright.functions.names import normalize_name
from binwright.operators.reliance import is_proven
from binwright.operators.validation import cast_run_columns
from binwright.plans.components import connected_components
from binwright.plans.similarity import find_similar_sets
from binwright.plans.skew import lookup_join

MIN_SIMILARITY = 0.8
MIN_BINS = 5


def find_seed_bin_components(
    pairs: DataFrame,
    min_runs: int = MIN_RUNS,
    improvement_threshold: float = STRONG_IMPROVEMENT_THRESHOLD,
) -> DataFrame:
    """Find the connected components of proven pairs, each named after its first bin. Components can be regression-tested independently."""
    edges = pairs.filter(is_proven(min_runs, improvement_threshold)).select(
        F.concat(F.lit("seed:"), "seed").alias("a"),
        F.concat(F.lit("bin:"), "bin_name").alias("b"),
    )
    node_parts = F.split("node", ":", limit=2)
    nodes = connected_components(edges).select(
        node_parts[0].alias("node_kind"), node_parts[1].alias("node_name"), "component"
    )
    is_bin = F.col("node_kind") == "bin"
    component_stats = nodes.groupBy("component").agg(
        F.min(F.when(is_bin, F.col("node_name"))).alias("group_name"),
        F.count_if(is_bin).alias("group_bins"),
        F.count_if(~is_bin).alias("group_seeds"),
    )
    return lookup_join(
        nodes,
        component_stats,
        ["component"],
        rows=F.col("group_bins") + F.col("group_seeds"),
    ).drop("component")


def find_similar_seeds(
    raw_runs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    min_bins: int = MIN_BINS,
) -> DataFrame:
    """Find all pairs of seeds whose bin sets have at least the given Jaccard similarity."""
    seed_bins = cast_run_columns(raw_runs).select(
        normalize_name("seed").alias("owner"), normalize_name("bin_name").alias("item")
    )
    return find_similar_sets(seed_bins, min_similarity, min_bins).toDF(
        "seed_a", "seed_b", "bins_a", "bins_b", "shared_bins", "jaccard"
    )
