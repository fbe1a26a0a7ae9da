"""Materialize intermediate tables in the cluster's shared directory.

A staged table is computed once, truncates lineage, survives executor loss, and gives the
optimizer a measured size and column pruning for every later read.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from pathlib import Path
from typing import Any

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from binwright.plans.sizes import (
    ROW_BYTES_COLUMN,
    TableSize,
    size_aggregates,
    with_row_bytes,
)
from binwright.session import is_local
from binwright.sources.filesystem import resolve_hadoop_path

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_INLINE_ROWS = 5000
MAX_CONCURRENT_ACTIONS = 8

_lock = threading.Lock()
_scratch_roots: dict[tuple[str, str], str] = {}
# Sizes of staged tables, keyed by directory name.
_staged_sizes: dict[str, TableSize] = {}
# Paths of the tables staged in the innermost scope.
_staging_scope: ContextVar[list[str] | None] = ContextVar("staging_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's checkpoint directory if it is unset, so that long model fits can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(new_scratch_path(spark, "checkpoints"))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's scratch directory, which is created on demand and deleted on exit."""
    with _lock:
        shared_dir = get_shared_dir(spark).rstrip("/")
        key = (spark.sparkContext.applicationId, shared_dir)
        if key not in _scratch_roots:
            root = f"{shared_dir}/binwright-{uuid.uuid4().hex}"
            fs, hadoop_path = resolve_hadoop_path(spark, root)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _scratch_roots[key] = root
    return f"{_scratch_roots[key]}/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame in the shared directory and return a DataFrame that reads it back."""
    return stage_with_metrics(df, partition_by=partition_by)[0]


def stage_with_metrics(
    df: DataFrame, *aggregates: Column, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, list[Any]]:
    """Stage a DataFrame and compute aggregates as observed metrics during the write, without an extra pass.

    The aggregates must not contain lambda functions: Spark would send a lambda's last argument back to the driver
    with each task result.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    observation = Observation()
    if (scope := _staging_scope.get()) is not None:
        scope.append(path)
    metrics = (
        aggregate.alias(f"aggregate_{index}")
        for index, aggregate in enumerate(aggregates)
    )
    observed_df = with_row_bytes(df).observe(observation, *size_aggregates(), *metrics)
    observed_df.drop(ROW_BYTES_COLUMN).write.partitionBy(*partition_by).parquet(path)
    num_rows, num_bytes, *metric_values = observation.get.values()
    _staged_sizes[_dir_name(path)] = TableSize(num_rows, num_bytes)
    return spark.read.schema(df.schema).parquet(path), metric_values


def get_staged_size(df: DataFrame) -> TableSize | None:
    """Return the size of the staged or inlined table that a DataFrame projects or filters; None for other plans."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    if plan.nodeName() == "LocalRelation":
        rows = plan.data()
        return TableSize(
            rows.size(),
            df.sparkSession._jvm.org.apache.spark.util.SizeEstimator.estimate(
                rows.toList()
            ),
        )
    return _staged_sizes.get(_get_scanned_dir(plan))


def row_count(table: DataFrame) -> int:
    """Return the row count of an unmodified result of ``stage`` or ``stage_small``, without running a job."""
    size = get_staged_size(table)
    return table.count() if size is None else size.rows


def stage_small(df: DataFrame) -> DataFrame:
    """Collect a typically small DataFrame, such as a list of targets, and inline it in later query plans.

    This avoids a write and a scan per use. Falls back to ``stage`` above ``MAX_INLINE_ROWS`` rows.
    """
    arrow_table = df.limit(MAX_INLINE_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_INLINE_ROWS:
        return stage(df)
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[list[DataFrame]]:
    """On exit, delete the tables staged in the block, except those read by DataFrames added to the yielded list."""
    outer_scope = _staging_scope.get()
    staged_paths = []
    retained_dfs = []
    token = _staging_scope.set(staged_paths)
    try:
        yield retained_dfs
    finally:
        _staging_scope.reset(token)
        referenced_dirs = (
            {name for df in retained_dfs for name in _get_scanned_dirs(df)}
            if staged_paths
            else set()
        )
        for path in staged_paths:
            if _dir_name(path) not in referenced_dirs:
                _delete_staged_path(spark, path)
            elif outer_scope is not None:
                outer_scope.append(path)


def frees_its_tables[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to delete the tables it stages, except those that its result reads.

    The function must take a SparkSession or DataFrame argument.
    """

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        source = next(
            value
            for value in (*args, *kwargs.values())
            if isinstance(value, SparkSession | DataFrame)
        )
        with staging_scope(
            source if isinstance(source, SparkSession) else source.sparkSession
        ) as retained_dfs:
            retained_dfs.append(compute(*args, **kwargs))
        return retained_dfs[0]

    return wrapper


def release_staged(*tables: DataFrame) -> None:
    """Delete tables staged in the current scope before it exits. They must not be read again."""
    scope = _staging_scope.get() or []
    for table in tables:
        scanned_dirs = _get_scanned_dirs(table)
        for path in [path for path in scope if _dir_name(path) in scanned_dirs]:
            scope.remove(path)
            _delete_staged_path(table.sparkSession, path)


def run_concurrently(
    spark: SparkSession,
    *steps: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with_thread_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(copy_context().run, with_thread_properties(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model scores, that can be read without running tasks."""
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def create_arrow_table(rows: Sequence[Sequence[Any]], schema: str) -> pa.Table:
    """Create an Arrow table from a few rows and a Spark DDL schema."""
    struct = StructType.fromDDL(schema)
    return pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )


def _delete_staged_path(spark: SparkSession, staged_path: str) -> None:
    _staged_sizes.pop(_dir_name(staged_path), None)
    fs, hadoop_path = resolve_hadoop_path(spark, staged_path)
    fs.delete(hadoop_path, True)


def _dir_name(path: str) -> str:
    return path.rpartition("/")[2]


def _get_scanned_dirs(df: DataFrame) -> set[str | None]:
    """Return the names of the directories that a DataFrame scans, including in subqueries."""
    plan = df._jdf.queryExecution().analyzed()
    plans = [plan, *_scala_seq_to_list(plan.subqueriesAll())]
    return {
        _get_scanned_dir(leaf)
        for subplan in plans
        for leaf in _scala_seq_to_list(subplan.collectLeaves())
    }


def _get_scanned_dir(plan: JavaObject) -> str | None:
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().getClass().getSimpleName() != "HadoopFsRelation"
    ):
        return None
    roots = plan.relation().location().rootPaths()
    return roots.head().getName() if roots.size() == 1 else None


def _scala_seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]
