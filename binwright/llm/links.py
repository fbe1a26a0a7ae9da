"""Compute each row's link count and duplicate class from per-tile results, without materializing the links.

Exact duplicates are collapsed into one *node* before comparison. For each of its nodes, a tile then emits the number
of linked rows and one spanning forest edge. The output is linear in the number of nodes, however dense the graph is.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.plans.components import connected_components
from binwright.plans.skew import lookup_join
from binwright.plans.staging import stage

LINK_STATS_SCHEMA = "node long, links long, root long"


def deduplicate_by_fingerprint(members: DataFrame) -> DataFrame:
    """Stage one row per non-null ``fingerprint``, with its smallest ``id``, row count (``copies``) and a ``node`` ID.

    All other columns must be functionally dependent on the fingerprint.
    """
    other_columns = (
        F.any_value(name).alias(name)
        for name in members.columns
        if name not in ("id", "fingerprint")
    )
    return stage(
        members.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), *other_columns)
        .withColumn("node", F.monotonically_increasing_id())
    )


class LinkCollector:
    """Track link counts and union-find roots for one or two tiles with ``node`` and ``copies`` columns."""

    def __init__(self, rows: pa.Table):
        nodes = rows["node"].to_numpy()
        order = np.argsort(nodes)
        self._nodes = nodes[order]
        self._copies = rows["copies"].to_numpy()[order]
        self._ranks = np.argsort(order)
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the row indices in ``left`` and ``right``. Each link must be added only once."""
        left = self._ranks[left]
        right = self._ranks[right]
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def result(self) -> pa.Table:
        """Return each linked ``node`` with its ``links`` count and ``root`` (the smallest node in its component)."""
        linked_indices = np.flatnonzero(self._links)
        roots = self._nodes[self._roots[linked_indices]]
        return pa.table(
            {
                "node": self._nodes[linked_indices],
                "links": self._links[linked_indices],
                "root": roots,
            }
        )


def assign_duplicate_classes(
    members: DataFrame, nodes: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``class_id`` and ``component`` to rows with ``id`` and ``fingerprint`` columns.

    ``class_id`` is the smallest ID in the row's connected component. ``component`` distinguishes classes even when
    IDs are duplicated, and is null for rows with no links.
    """
    link_stats = stage(link_stats)
    edges = link_stats.filter("node != root").select(
        F.col("node").alias("a"), F.col("root").alias("b")
    )
    node_stats = (
        link_stats.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges), "node")
    )
    duplicate_nodes = stage(
        nodes.join(node_stats, "node", "left")
        .select(
            "fingerprint",
            "id",
            "copies",
            F.coalesce("component", "node").alias("component"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    class_ids = stage(
        duplicate_nodes.groupBy("component").agg(
            F.min("id").alias("class_id"), F.count("*").alias("nodes")
        )
    )
    labelled_nodes = lookup_join(
        duplicate_nodes, class_ids, ["component"], rows="nodes"
    ).drop("id", "nodes")
    # Exclude null fingerprints from the join to avoid skew: they would all hash to the same partition.
    has_fingerprint = F.isnotnull("fingerprint")
    labelled_members = lookup_join(
        members.filter(has_fingerprint),
        stage(labelled_nodes),
        ["fingerprint"],
        rows="copies",
    )
    return labelled_members.unionByName(
        members.filter(~has_fingerprint), allowMissingColumns=True
    ).select(
        *members.columns,
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("class_id", "id").alias("class_id"),
        "component",
    )
