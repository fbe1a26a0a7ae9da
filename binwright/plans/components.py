"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each node merges into the node with the smallest hash among itself and its neighbours. This shrinks
any graph by a constant factor in expectation, so even a long chain converges in O(log n) passes.
The first passes use the smallest name instead, which contracts a star centred on its smallest node
in one pass. Neighbours are aggregated, never collected, so high-degree nodes need no special handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.functions.columns import named_struct
from binwright.plans.skew import lookup_join
from binwright.plans.staging import frees_its_tables, row_count, stage

_NAME_ORDERED_PASSES = 3


@frees_its_tables
def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``."""
    contractions = []
    while not contractions or row_count(edges):
        merge_targets = stage(_select_merge_targets(edges, attempt=len(contractions)))
        contractions.append(merge_targets.drop("degree"))
        edges = stage(_contract_edges(edges, merge_targets))

    labels = contractions.pop()
    for merge_targets in reversed(contractions):
        final_labels = labels.withColumnsRenamed(
            {"component": "final", "node": "component"}
        )
        joined = lookup_join(merge_targets, final_labels, ["component"])
        labels = stage(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def _select_merge_targets(edges: DataFrame, attempt: int) -> DataFrame:
    """Return each ``node`` with its ``degree`` and the ``component`` it merges into in this pass."""
    directed_edges = edges.select(
        F.inline(
            F.array(
                named_struct(node="a", other="b"), named_struct(node="b", other="a")
            )
        )
    )
    if attempt < _NAME_ORDERED_PASSES:
        merge_target = F.min(F.least("node", "other"))
    else:
        node_key, neighbour_key = (
            named_struct(hash=F.xxhash64(F.lit(attempt), endpoint), name=endpoint)
            for endpoint in ("node", "other")
        )
        merge_target = F.min(F.least(node_key, neighbour_key))["name"]
    return directed_edges.groupBy("node").agg(
        merge_target.alias("component"), F.count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    """Replace each endpoint with its merge target, then drop self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        endpoint_targets = merge_targets.withColumnRenamed("node", endpoint)
        edges = (
            lookup_join(edges, endpoint_targets, [endpoint], rows="degree")
            .drop(endpoint, "degree")
            .withColumnRenamed("component", endpoint)
        )
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
