"""Job helpers for resolving paths, loading inputs and caching the run history."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from binwright.operators.cleaning import clean_runs
from binwright.operators.history import History
from binwright.operators.validation import require_usable_runs
from binwright.plans.staging import new_scratch_path, staging_scope

_history_cache: ContextVar[dict[str, History] | None] = ContextVar(
    "shared_histories", default=None
)


def job(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to release its staged tables, except those that its result or a cached history depends on."""

    @wraps(compute)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with staging_scope(spark) as retained_dfs:
            try:
                retained_dfs.append(compute(spark, *args, **kwargs))
            finally:
                retained_dfs += [
                    df
                    for history in (_history_cache.get() or {}).values()
                    for df in history.tables()
                ]
        return retained_dfs[0]

    return wrapper


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input_table(
    spark: SparkSession, data_dir: str, name: str = "coverage_runs"
) -> DataFrame:
    """Read an input table from Parquet without validation or cleaning."""
    return spark.read.parquet(input_path(data_dir, name))


def read_validated_runs(
    spark: SparkSession, data_dir: str, name: str = "coverage_runs"
) -> DataFrame:
    """Read raw runs, failing fast on fatal validation errors before a job computes or overwrites anything."""
    return require_usable_runs(read_input_table(spark, data_dir, name))


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of the named output, using a new temporary directory if ``output_dir`` is not set."""
    return f"{str(output_dir or new_scratch_path(spark, 'output')).rstrip('/')}/{name}"


def load_run_history(spark: SparkSession, data_dir: str) -> History:
    """Load the cleaned run history."""
    if _history_cache.get() is not None:
        return load_keyed_history(spark, data_dir)
    return History(clean_runs(read_validated_runs(spark, data_dir)))


def load_keyed_history(spark: SparkSession, data_dir: str) -> History:
    """Load the cleaned run history with a run key for random splits, at the cost of storing one extra column."""
    shared_cache = _history_cache.get()
    histories = {} if shared_cache is None else shared_cache
    if data_dir not in histories:
        histories[data_dir] = History.from_raw(read_validated_runs(spark, data_dir))
    return histories[data_dir]


@contextmanager
def sharing_history() -> Iterator[None]:
    """Cache the cleaned history and its aggregates for reuse by all jobs in this context."""
    token = _history_cache.set({})
    try:
        yield
    finally:
        _history_cache.reset(token)
