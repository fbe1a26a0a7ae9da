"""Helpers for aliasing columns and building nested column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column in the mapping with its key."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct column with the given field names and values."""
    return F.struct(*alias_columns(fields))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions)


def double_lit(value: float | None) -> Column:
    """Create a nullable double literal."""
    return F.lit(value).cast("double")


def collect_sorted_list(value: ColumnOrName, sort_key: ColumnOrName) -> Column:
    """Aggregate values into an array ordered by ``sort_key``. Intended for small groups."""
    return F.sort_array(F.collect_list(named_struct(order=sort_key, item=value)))[
        "item"
    ]
