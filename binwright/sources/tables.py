"""Versioned tables stored as ordinary Spark output directories, one per numbered commit.

A write is committed once its ``_SUCCESS`` marker exists, so an interrupted job leaves the table
unchanged. Data is never modified in place or deleted; a table supports one writer at a time.
For external readers, a published table's ``_CURRENT`` file points to its current version directory.
"""

import json
import math
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from binwright.plans.staging import run_concurrently
from binwright.sources import filesystem

SUCCESS_MARKER = "_SUCCESS"
CURRENT_VERSION_FILE = "_CURRENT"
# Incremental commit kinds, which add to a table instead of overwriting it.
_ACCUMULATING_KINDS = ("load", "rows", "changes")
# Kind prefix for compaction commits: "since<N>" supersedes the commits from number N onward.
_MERGED_KIND = "since"
_COMMIT_PATH_PATTERN = re.compile(r".*/(\d+)-[0-9a-f]{8}\.([a-z]+\d*)$")


class Commit(NamedTuple):
    """The sequence number, kind and output directory of a single table write."""

    number: int
    kind: str
    path: str


def list_commits(spark: SparkSession, table: str) -> list[Commit]:
    """List a table's completed commits, oldest first."""
    markers = filesystem.glob_paths(
        spark, f"{filesystem.escape_glob(table)}/*/{SUCCESS_MARKER}"
    )
    return _parse_commit_paths(
        [marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers]
    )


def allocate_commit(table: str, number: int, kind: str) -> Commit:
    """Allocate a commit with a unique path, so that it does not collide with earlier attempts."""
    return Commit(number, kind, f"{table}/{number:08d}-{uuid.uuid4().hex[:8]}.{kind}")


def allocate_next_version(spark: SparkSession, table: str, kind: str) -> Commit:
    """Allocate the commit that will replace a table's current version."""
    commits = list_commits(spark, table)
    return allocate_commit(table, commits[-1].number + 1 if commits else 0, kind)


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Commit a write by creating its success marker."""
    filesystem.write_text(spark, f"{folder}/{SUCCESS_MARKER}", "")


def get_current_version(spark: SparkSession, table: str) -> Commit:
    """Return the latest committed version of a published table."""
    commits = list_commits(spark, table)
    if not commits:
        raise FileNotFoundError(f"Nothing has been published at {table}.")
    return commits[-1]


def superseded(spark: SparkSession, table: str) -> list[str]:
    """List committed or abandoned directories superseded by later commits. They can be deleted once no reader uses them."""
    active_commits = _filter_active_commits(list_commits(spark, table))
    attempts = _parse_commit_paths(
        filesystem.glob_paths(spark, f"{filesystem.escape_glob(table)}/*")
    )
    return [
        commit.path
        for commit in attempts
        if active_commits
        and commit not in active_commits
        and commit.number <= active_commits[-1].number
    ]


def _parse_commit_paths(paths: Sequence[str]) -> list[Commit]:
    return sorted(
        Commit(int(match[1]), match[2], match[0])
        for match in map(_COMMIT_PATH_PATTERN.match, paths)
        if match
    )


def _filter_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits that are not superseded by a later one in ``commits``, oldest first."""
    active_commits, superseded_from = [], math.inf
    for commit in reversed(commits):
        if commit.number < superseded_from:
            active_commits.append(commit)
            if commit.kind.startswith(_MERGED_KIND):
                superseded_from = int(commit.kind.removeprefix(_MERGED_KIND))
            elif commit.kind not in _ACCUMULATING_KINDS:
                break
    return active_commits[::-1]


def _write(
    df: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write a DataFrame without committing it."""
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**options).partitionBy(*partition_by).save(path, file_format)


def publish(
    df: DataFrame,
    table: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> str:
    """Atomically replace a table's contents and return the new version's directory."""
    version = allocate_next_version(df.sparkSession, table, file_format)
    _write(df, version.path, file_format, partition_by, **options)
    mark_finished(df.sparkSession, version.path)
    filesystem.write_text_atomically(
        df.sparkSession,
        f"{table}/{CURRENT_VERSION_FILE}",
        version.path.rpartition("/")[2],
    )
    return version.path


def publish_and_read(df: DataFrame, table: str, **options: str) -> DataFrame:
    """Replace a Parquet table's contents with ``df`` and read the new version back."""
    return df.sparkSession.read.schema(df.schema).parquet(publish(df, table, **options))


def read_published(spark: SparkSession, table: str, **options: str) -> DataFrame:
    """Read the current version of a published table."""
    version = get_current_version(spark, table)
    return spark.read.load(version.path, version.kind, **options)


def write_json_report(report_df: DataFrame, path: str) -> None:
    """Write a one-row report as an indented JSON file at a fixed path, as dashboards expect."""
    (report_json,) = report_df.selectExpr("to_json(struct(*))").first()
    filesystem.write_text_atomically(
        report_df.sparkSession,
        path,
        json.dumps(json.loads(report_json), indent=2) + "\n",
    )


class _BatchTable:
    """A table built from numbered batches, each applied exactly once.

    If ``divided_by`` is set, each commit is partitioned by that column to enable partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        divided_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.divided_by = divided_by

    @cached_property
    def parts(self) -> list[Commit]:
        """The commits applied so far, oldest first."""
        return list_commits(self.spark, self.path)

    def has(self, number: int) -> bool:
        """Return whether a batch was applied. If the oldest commit is a full snapshot, it covers all earlier batches."""
        if (
            self.parts
            and self.parts[0].kind == "full"
            and number <= self.parts[0].number
        ):
            return True
        return any(commit.number == number for commit in reversed(self.parts))

    def _add(self, kind: str, batches: Mapping[int, DataFrame]) -> None:
        """Write batches concurrently, then commit them in order so that an interruption leaves no gaps."""
        committed = self.parts
        pending = {
            allocate_commit(self.path, batch_id, kind): df.select(*self.schema.names)
            for batch_id, df in batches.items()
        }
        run_concurrently(
            self.spark,
            *(partial(self._write, df, commit.path) for commit, df in pending.items()),
        )
        for commit in sorted(pending):
            mark_finished(self.spark, commit.path)
            committed.append(commit)

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.divided_by:
            _write(
                rows.hint("rebalance", self.divided_by),
                path,
                "parquet",
                [self.divided_by],
            )
        else:
            _write(rows, path, "parquet")

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(*(commit.path for commit in commits))
            .select(*self.schema.names)
        )


class AppendTable(_BatchTable):
    """An append-only table."""

    def apply(self, number: int, rows: DataFrame) -> None:
        """Append a batch unless it has already been applied."""
        if not self.has(number):
            self._add("rows", {number: rows})

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._scan(self.parts)


class UpsertTable(_BatchTable):
    """A merge-on-read table with one row per key.

    Each batch writes only its own rows, so write cost scales with batch size rather than table size. Reads
    merge the commits, keeping the latest row per key unless ``combine`` provides a different merge function.
    Beyond ``max_changes`` commits, the latest ones are compacted together with older ones of comparable size.
    Each row is therefore rewritten O(log n) times, and small batches do not trigger a rewrite of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_changes: int = 16,
        divided_by: str | None = None,
    ):
        super().__init__(spark, path, schema, divided_by)
        self.keys, self.combine, self.max_changes = (
            list(keys),
            combine or self._newest,
            max_changes,
        )

    def apply(self, number: int, rows: DataFrame) -> None:
        """Upsert a batch unless it has already been applied. The batch must have one row per key."""
        self.apply_all({number: rows})

    def apply_all(self, batches: Mapping[int, DataFrame]) -> None:
        """Upsert a backlog of batches, keyed by batch ID."""
        pending = {
            batch_id: df for batch_id, df in batches.items() if not self.has(batch_id)
        }
        if pending and self.parts and min(pending) < self.parts[-1].number:
            raise ValueError(
                f"Batch {min(pending)} comes after batch {self.parts[-1].number} was applied to {self.path}."
            )
        self._add("changes", pending)
        if (
            len(active_commits := _filter_active_commits(self.parts))
            > 1 + self.max_changes
        ):
            self._merge_newest(active_commits)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the current snapshot, or the one preceding batch ``before``. Key filters are pushed down to the scans."""
        return self._folded(
            _filter_active_commits(
                [commit for commit in self.parts if commit.number < before]
            )
        )

    def _merge_newest(self, active_commits: Sequence[Commit]) -> None:
        sizes = [
            filesystem.total_bytes(self.spark, filesystem.escape_glob(commit.path))
            for commit in active_commits
        ]
        start = len(active_commits) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        kind = (
            f"{_MERGED_KIND}{active_commits[start - 1].number + 1}" if start else "full"
        )
        self._add(
            kind, {active_commits[-1].number: self._folded(active_commits[start:])}
        )

    def _folded(self, commits: Sequence[Commit]) -> DataFrame:
        if len(commits) <= 1:
            return self._scan(commits)
        union_df = reduce(
            DataFrame.union,
            (
                self._scan([commit]).withColumn("_batch", F.lit(commit.number))
                for commit in commits
            ),
        )
        return self.combine(union_df).select(*self.schema.names)

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.keys]
        latest_df = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_columns), "_batch").alias("_row")
        )
        return latest_df.select(*self.keys, "_row.*")
