"""Jaccard similarity self-join on word shingles using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

1. Each distinct text gets one label of MinHash symbols per tree. Sorting a tree's labels puts them in trie order, so
   a leaf's longest common prefix with any other leaf can be computed from its neighbours.
2. Starting from the full label, the prefix is shortened until the expected recall meets the target. Recall is
   estimated from the similarities observed in the tries, so the search stops early when duplicates are very similar.
3. Texts with the same prefix form a bucket, whose smallest node is its *leader*. Similar texts share the same few
   leaders in most trees, so each text is shuffled roughly once rather than once per tree.
4. Texts that share a leader are compared exactly, in the group of their smallest common leader.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwright.functions.columns import quoted, named_struct
from binwright.llm.batches import Batches, fingerprint, map_slices, utf8_buffers
from binwright.llm.links import (
    LINK_STATS_SCHEMA,
    LinkCollector,
    assign_duplicate_classes,
    deduplicate_by_fingerprint,
)
from binwright.llm.shingles import (
    compute_minhash_signature,
    compute_intersection_sizes,
    hash_shingles,
)
from binwright.llm.tiles import compare_within_groups
from binwright.plans.skew import with_join_hint, lookup_join
from binwright.plans.staging import frees_its_tables, stage

TEXTS_PER_TILE = 1024
TILE_BYTES = 4 * 2**20

_SYMBOL_BYTES = 2


@dataclass(frozen=True)
class LSHForest:
    """Similarity criteria and LSH forest parameters for finding links with the target ``recall``."""

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.trees <= 256
            and min(self.depth, self.shingle_words) > 0
        ):
            raise ValueError(
                "A forest has 1 to 256 trees, a positive depth and width, and a threshold up to 1."
            )
        if self.chance(self.threshold, 1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at this threshold."
            )

    def chance(self, similarity: float, prefix_length: int) -> float:
        """Return the probability that two texts share a prefix of the given length in at least one tree."""
        return 1 - (1 - similarity**prefix_length) ** self.trees

    @property
    def shortest_prefix(self) -> int:
        """The largest prefix length that meets the target recall even if every link is exactly at the threshold."""
        return max(
            length
            for length in range(1, self.depth + 1)
            if self.chance(self.threshold, length) >= self.recall
        )

    def prefix_for(self, pair_counts: Mapping[int, int]) -> int:
        """Return the largest prefix length whose expected recall meets the target.

        ``pair_counts`` counts pairs by the number of trees in which they are adjacent and share the shortest prefix.
        This underestimates similarity in large buckets, which biases the result toward shorter prefixes.
        """
        prefix_length = self.depth
        min_length = self.shortest_prefix
        estimates = [
            (((num_trees - 1) / self.trees) ** (1 / min_length), count)
            for num_trees, count in pair_counts.items()
        ]
        # Add a pseudo-count at the threshold so that a few near-identical pairs do not dominate the estimate.
        similarities, counts = np.array([(self.threshold, 1), *estimates]).T
        similarities = similarities.clip(min=self.threshold)
        while (
            prefix_length > min_length
            and np.average(self.chance(similarities, prefix_length), weights=counts)
            < self.recall
        ):
            prefix_length -= 1
        return prefix_length


@frees_its_tables
def near_duplicate_texts(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_links`` and ``class_id`` (the smallest ID in its connected component).

    Two rows are linked if the Jaccard similarity of their ``text`` shingles is at least the threshold; see
    ``hash_shingles``. There are no false positives, and group sizes are not capped. All texts with no words form one
    class, and null texts have no links. Each row is a separate document, even if its ID is null or duplicated. Empty
    input yields empty output. Other columns are ignored.
    """
    return _cluster_documents(docs, forest).select(
        F.col("id").alias("doc_id"), "class_id", "n_links"
    )


@frees_its_tables
def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep the row with the smallest ID in each ``near_duplicate_texts`` class, preserving all columns.

    If several linked rows share that ID, only one is kept.
    """
    document_key = named_struct(id="id", fingerprint="fingerprint")
    linked_docs = _cluster_documents(docs, forest).filter("n_links > 0")
    memberships = stage(
        linked_docs.select(
            document_key.alias("document"), "class_id", "component"
        ).distinct()
    )
    input_key = named_struct(
        id=F.col("doc_id").cast("long"),
        fingerprint=fingerprint(F.col("text").cast("string")),
    )
    keyed_docs = docs.select(
        F.struct(*map(quoted, docs.columns)).alias("row"), input_key.alias("document")
    )
    joined_docs = keyed_docs.join(with_join_hint(memberships), "document", "left")
    is_linked = F.isnotnull("component")
    min_id_docs = joined_docs.filter(
        is_linked & F.col("class_id").eqNullSafe(F.col("document.id"))
    )
    representatives = min_id_docs.groupBy("component").agg(
        F.min_by("row", "document.fingerprint").alias("row")
    )
    return (
        joined_docs.filter(~is_linked)
        .select("row.*")
        .union(representatives.select("row.*"))
    )


def _cluster_documents(docs: DataFrame, forest: LSHForest) -> DataFrame:
    text = F.col("text").cast("string")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.when(text.isNotNull(), fingerprint(text)).alias("fingerprint"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    schema = "id long, fingerprint struct<high: long, low: long>, labels binary"
    members = stage(map_slices(texts, partial(_compute_signatures, forest), schema))
    nodes = deduplicate_by_fingerprint(members)

    leaves = _match_leaf_prefixes(nodes, forest)
    candidate_groups = _build_candidate_groups(
        leaves, forest.prefix_for(_count_pairs_by_tree_matches(leaves))
    )
    candidates = (
        _join_texts(candidate_groups, nodes, texts)
        .withColumn("group", F.explode("groups"))
        .drop("groups")
    )
    row_weight = F.greatest(F.lit(1 / TEXTS_PER_TILE), F.col("bytes") / TILE_BYTES)
    link_stats = compare_within_groups(
        candidates, row_weight, partial(_verify_candidates, forest), LINK_STATS_SCHEMA
    )
    return assign_duplicate_classes(members.drop("labels"), nodes, link_stats)


def _compute_signatures(forest: LSHForest, batches: Batches) -> Batches:
    """Replace ``text`` with its concatenated ``labels``, each a one-byte tree index followed by MinHash symbols."""
    rng = np.random.default_rng(forest.seed)
    multipliers = (
        rng.integers(2**32, size=forest.trees * forest.depth, dtype=np.uint32) | 1
    )
    tree_indices = np.arange(forest.trees, dtype=np.uint8)[:, None]

    def compute_labels(text: str) -> bytes:
        signature = compute_minhash_signature(
            hash_shingles(text, forest.shingle_words), multipliers
        )
        return np.concatenate(
            [tree_indices, signature.view(np.uint8).reshape(forest.trees, -1)], axis=1
        ).tobytes()

    for batch in batches:
        labels = pa.array(
            [compute_labels(text) for text in batch["text"].to_pylist()], pa.binary()
        )
        yield batch.drop_columns("text").append_column("labels", labels)


def _match_leaf_prefixes(nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the leaves that may share the shortest prefix with another leaf.

    ``matched`` is the length of the leaf's longest common prefix, and ``previous`` is the preceding leaf if it shares
    the shortest prefix. The tries are range-partitioned and sorted, so a skewed branch is spread across many tasks.
    """
    label_bytes = 1 + _SYMBOL_BYTES * forest.depth
    min_length = forest.shortest_prefix

    def match_prefixes(batches: Batches) -> Batches:
        for batch in batches:
            labels = utf8_buffers(batch["label"])[0].reshape(len(batch), label_bytes)
            prefix_lengths = (
                np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1)
                - 1
            ) // _SYMBOL_BYTES
            # A leaf at a batch boundary is missing one neighbour, so keep it at every depth.
            max_lengths = np.maximum(
                np.append(forest.depth, prefix_lengths),
                np.append(prefix_lengths, forest.depth),
            )
            previous = pa.array(
                np.roll(batch["node"].to_numpy(), 1),
                mask=np.append(0, prefix_lengths) < min_length,
            )
            annotated = batch.append_column(
                "matched", pa.array(max_lengths)
            ).append_column("previous", previous)
            yield annotated.filter(max_lengths >= min_length)

    labels = F.array(
        *(
            F.substring("labels", 1 + tree * label_bytes, label_bytes)
            for tree in range(forest.trees)
        )
    )
    leaves = nodes.select(F.explode(labels).alias("label"), "node")
    sorted_leaves = leaves.repartitionByRange("label", "node").sortWithinPartitions(
        "label", "node"
    )
    return stage(
        sorted_leaves.mapInArrow(
            match_prefixes, "label binary, node long, matched long, previous long"
        )
    )


def _count_pairs_by_tree_matches(leaves: DataFrame) -> dict[int, int]:
    pairs = leaves.filter("previous IS NOT NULL").groupBy(
        F.least("node", "previous"), F.greatest("node", "previous")
    )
    return dict(
        pairs.agg(F.count("*").alias("trees")).groupBy("trees").count().collect()
    )


def _build_candidate_groups(leaves: DataFrame, prefix_length: int) -> DataFrame:
    """Return each ``node`` that shares a prefix, its ``leaders``, and the subset of them to compare as ``groups``.

    A group is pruned if all its members share a smaller minimum leader, whose group already covers every pair.
    """
    bucket_key = F.substring("label", 1, 1 + _SYMBOL_BYTES * prefix_length).alias(
        "branch"
    )
    matched_leaves = leaves.filter(F.col("matched") >= prefix_length).select(
        bucket_key, "node"
    )
    buckets = matched_leaves.groupBy("branch").agg(
        F.min("node").alias("leader"), F.count("*").alias("rows")
    )
    leaf_leaders = lookup_join(
        matched_leaves,
        stage(buckets.filter("rows > 1")),
        ["branch"],
        "inner",
        rows="rows",
    )
    leaders_by_node = stage(
        leaf_leaders.groupBy("node").agg(F.collect_set("leader").alias("leaders"))
    )
    memberships = leaders_by_node.withColumn("group", F.explode("leaders"))
    min_leader = F.array_min("leaders")
    required_groups = (
        memberships.groupBy("group")
        .agg(F.min(min_leader).alias("least"), F.max(min_leader).alias("greatest"))
        .filter(
            (F.col("least") < F.col("greatest")) | (F.col("least") == F.col("group"))
        )
    )
    # A large group may have been pruned, so the lookup join must detect hot keys from the memberships themselves.
    return (
        lookup_join(
            memberships, stage(required_groups.select("group")), ["group"], "left_semi"
        )
        .groupBy("node")
        .agg(
            F.any_value("leaders").alias("leaders"),
            F.collect_list("group").alias("groups"),
        )
    )


def _join_texts(
    candidate_groups: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join each candidate node to the ``text`` of its row with the smallest ID, without fetching its other copies."""
    document_key = named_struct(id="id", fingerprint="fingerprint").alias("document")
    candidates = stage(
        candidate_groups.join(nodes.select("node", "copies", document_key), "node")
    )
    candidate_texts = (
        texts.select(document_key, "text")
        .join(with_join_hint(candidates), "document")
        .drop("document")
    )
    return stage(
        candidate_texts.dropDuplicates(["node"]).withColumn(
            "bytes", F.octet_length("text")
        )
    )


def _verify_candidates(
    forest: LSHForest, first: pa.Table, second: pa.Table | None
) -> pa.Table:
    """Return a group's link statistics using exact Jaccard similarity, skipping pairs that share a smaller leader."""
    rows = first if second is None else pa.concat_tables([first, second])
    left = slice(0, len(first))
    right = slice(0 if second is None else len(first), len(rows))
    leader = rows["group"][0].as_py()
    collector = LinkCollector(rows)
    row_leaders = rows["leaders"].to_pylist()
    smaller_leaders = [
        np.array([other for other in leaders if other < leader], np.int64)
        for leaders in row_leaders
    ]
    belongs_to_group = compute_intersection_sizes(smaller_leaders, left, right) == 0
    i, j = np.nonzero(
        np.triu(belongs_to_group, 1) if second is None else belongs_to_group
    )
    if len(i):
        shingle_sets = [
            np.unique(hash_shingles(text, forest.shingle_words))
            for text in rows["text"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection_sizes = compute_intersection_sizes(shingle_sets, left, right)[i, j]
        is_link = (
            intersection_sizes / (sizes[left][i] + sizes[right][j] - intersection_sizes)
            >= forest.threshold
        )
        collector.add(i[is_link], j[is_link] + right.start)
    return collector.result()
