"""Joins that hold up when a few keys own most of the rows."""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binwright.functions.columns import ColumnOrName, as_column, quoted
from binwright.plans.sizes import (
    TableSize,
    size_aggregates,
    estimate_stored_bytes,
    with_row_bytes,
)
from binwright.plans.staging import stage, get_staged_size

# Uncompressed, as the rows lie in an executor's memory.
BROADCAST_THRESHOLD_BYTES = 32 * 2**20
SPLIT_BYTES = 128 * 2**20
HOT_KEY_ROW_THRESHOLD = 50_000
MAX_INLINE_KEYS = 4096
TILE_ROWS = 1000


def can_broadcast(table: DataFrame) -> bool:
    """Whether a table is small enough to send to every executor.

    A staged table was measured when it was written. Any other is measured now, unless even its files are too large.
    """
    size = get_staged_size(table)
    if size is None and estimate_stored_bytes(table) <= BROADCAST_THRESHOLD_BYTES:
        size = TableSize(*with_row_bytes(table).agg(*size_aggregates()).first())
    return size is not None and size.bytes <= BROADCAST_THRESHOLD_BYTES


def with_join_hint(table: DataFrame) -> DataFrame:
    """A table marked for broadcast if it fits, and otherwise kept from being broadcast on the optimizer's estimate."""
    return F.broadcast(table) if can_broadcast(table) else table.hint("merge")


def repartition_small_input(frame: DataFrame, *keys: str) -> DataFrame:
    """Spread an input too small to give each core a split. Larger inputs are left unshuffled."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(cores, *keys)
        if estimate_stored_bytes(frame) < cores * SPLIT_BYTES
        else frame
    )


def key_hash(columns: Iterable[str]) -> Column:
    """A 64-bit hash of columns. It only routes rows, so a collision never changes a result."""
    return F.xxhash64(*map(quoted, columns))


def key_hash_in(keys: Sequence[str], hashes: Collection[int]) -> Column:
    """Whether a row's key has one of the given hashes."""
    return key_hash(keys).isin(list(hashes)) if hashes else F.lit(False)


def find_hot_keys(
    frame: DataFrame, keys: Sequence[str], rows: ColumnOrName | None = None
) -> DataFrame:
    """The ``_hash`` and the number of ``_rows`` of every key with more than ``HOT_KEY_ROWS``.

    ``rows`` is a column that already holds each key's count; without it the frame is counted.
    """
    by_hash = key_hash(keys).alias("_hash")
    if rows is None:
        return (
            frame.groupBy(by_hash)
            .agg(F.count("*").alias("_rows"))
            .filter(F.col("_rows") > HOT_KEY_ROW_THRESHOLD)
        )
    return (
        frame.filter(as_column(rows) > HOT_KEY_ROW_THRESHOLD)
        .groupBy(by_hash)
        .agg(F.sum(rows).alias("_rows"))
    )


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows: ColumnOrName | None = None,
) -> DataFrame:
    """Join facts, which may be skewed, to a table with one row per key.

    A small table is broadcast; with a large one, hot keys are salted. ``rows`` is a column of the
    table that bounds the facts per key, which saves counting them. Give it only if every key that may
    be hot has a row in the table: facts without a match are shuffled too, and would stay unsalted.
    """
    if can_broadcast(table):
        return facts.join(F.broadcast(table), list(keys), how)
    return salted_join(
        facts,
        table,
        keys,
        how,
        (
            find_hot_keys(facts, keys)
            if rows is None
            else find_hot_keys(table, keys, rows)
        ),
    )


def salted_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str, hot: DataFrame
) -> DataFrame:
    """A shuffle join that spreads each ``hot`` key's facts by its own size and replicates only those keys' table rows.

    The salt is a hash of the row, so a retried task routes each row as before.
    """
    with_salts = _choose_salting_strategy(hot, keys)
    if with_salts is _with_one_salt:
        return facts.join(table.hint("merge"), list(keys), how)
    places = F.coalesce("_salts", F.lit(1))
    salted = _assign_salt(with_salts(facts), "_salt", places).drop("_salts")
    replicated = _replicate_rows(with_salts(table), "_salt", places).drop("_salts")
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def nested_lookup_join(
    facts: DataFrame,
    groups: DataFrame,
    members: DataFrame,
    keys: tuple[str, str],
    rows: tuple[str, str],
) -> DataFrame:
    """Left-join facts to ``groups`` by the first key and to their ``members`` by both, with one shuffle of each.

    ``rows`` names the column of either table that counts its key's facts. A hot group is spread by member, and a
    hot member by row. A group's columns are never shuffled along with its members, and its facts come out next to
    each other, so that they compress well.
    """
    group, member = keys
    with_group_salts = _choose_salting_strategy(
        find_hot_keys(groups, [group], rows[0]), [group]
    )
    with_member_salts = _choose_salting_strategy(
        find_hot_keys(members, keys, rows[1]), keys
    )
    places = F.coalesce("_salts", F.lit(1))
    values = F.struct(
        *(quoted(name) for name in members.columns if name not in keys)
    ).alias("_member")
    entries = _replicate_rows(
        with_member_salts(members.dropna(subset=keys).select(*keys, values)),
        "_salt",
        places,
    )
    mixed = _assign_salt(with_member_salts(facts), "_salt", places).unionByName(
        entries, allowMissingColumns=True
    )
    # A join on both keys would shuffle again, while a window accepts rows that are dealt by the first alone.
    match = F.first("_member", ignorenulls=True).over(
        Window.partitionBy(group, "_salt", member)
    )
    matched = (
        with_group_salts(mixed.drop("_salts"))
        .withColumn(
            "_salt", F.pmod(F.pmod(key_hash([member]), places) + F.col("_salt"), places)
        )
        .repartition(group, "_salt")
        .withColumn("_match", match)
        .filter(F.isnull("_member"))
        .select(*map(quoted, facts.columns), "_match.*", "_salt")
    )
    replicated = _replicate_rows(with_group_salts(groups), "_salt", places).drop(
        "_salts"
    )
    return matched.join(replicated.hint("merge"), [group, "_salt"], "left").drop(
        "_salt"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_rows: ColumnOrName,
    right_rows: ColumnOrName,
) -> DataFrame:
    """An inner join in which the matches of one key are spread over a grid of small tiles.

    ``left_rows`` and ``right_rows`` depend on the keys alone and give each side's rows for a key.
    """
    down, across = (
        F.greatest(F.ceil(as_column(rows) / TILE_ROWS), F.lit(1))
        for rows in (left_rows, right_rows)
    )
    left = _replicate_rows(_assign_salt(left, "_row", down), "_column", across)
    right = _replicate_rows(_assign_salt(right, "_column", across), "_row", down)
    return left.join(right, [*keys, "_row", "_column"]).drop("_row", "_column")


def deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Keep one row per key in each batch of a task's rows, without a shuffle.

    Deduplication of a stream has no map-side step of its own, so all copies of a row would meet in one task.
    """

    def first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, firsts = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(firsts)

    return rows.mapInArrow(first_of_each, rows.schema)


def _choose_salting_strategy(
    hot: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """The way to give rows their key's number of ``_salts``, which depends on how many keys are ``hot``."""
    salts = hot.select(
        "_hash", (4 * F.ceil(F.col("_rows") / HOT_KEY_ROW_THRESHOLD)).alias("_salts")
    )
    listed = salts.orderBy("_hash").limit(MAX_INLINE_KEYS + 1).collect()
    if not listed:
        return _with_one_salt
    if len(listed) <= MAX_INLINE_KEYS:
        return partial(_with_inline_salts, keys=keys, salts=listed)
    return partial(_with_joined_salts, keys=keys, salts=stage(salts))


def _with_one_salt(frame: DataFrame) -> DataFrame:
    return frame.withColumn("_salts", F.lit(1))


def _with_inline_salts(
    frame: DataFrame, keys: Sequence[str], salts: Sequence[tuple[int, int]]
) -> DataFrame:
    """Add the number of ``_salts`` to the rows of hot keys, which are few enough to be written into the plan."""
    by_count = defaultdict(list)
    for hashed, count in salts:
        by_count[count].append(hashed)
    return frame.withColumn(
        "_salts",
        F.coalesce(*(F.when(key_hash_in(keys, by_count[n]), n) for n in by_count)),
    )


def _with_joined_salts(
    frame: DataFrame, keys: Sequence[str], salts: DataFrame
) -> DataFrame:
    """The same for any number of hot keys. A table of them that is too large to broadcast is itself joined salted."""
    hashed = frame.withColumn("_hash", key_hash(keys))
    if can_broadcast(salts):
        return hashed.join(F.broadcast(salts), "_hash", "left").drop("_hash")
    lanes = F.lit(frame.sparkSession.sparkContext.defaultParallelism)
    in_every_lane = _replicate_rows(salts, "_lane", lanes).hint("merge")
    return (
        _assign_salt(hashed, "_lane", lanes)
        .join(in_every_lane, ["_hash", "_lane"], "left")
        .drop("_hash", "_lane")
    )


def _assign_salt(frame: DataFrame, name: str, places: Column) -> DataFrame:
    """Give each row one of some places, by the hash of all its columns but maps, which have none."""
    hashable = (column for column, kind in frame.dtypes if "map<" not in kind)
    return frame.withColumn(name, F.pmod(key_hash(hashable), places))


def _replicate_rows(frame: DataFrame, name: str, places: Column) -> DataFrame:
    """Repeat each row for every one of some places."""
    return frame.withColumn(
        name, F.explode(F.sequence(F.lit(0).cast("bigint"), places - 1))
    )
