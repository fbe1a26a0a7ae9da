"""Estimate in-memory row sizes, which compressed file sizes and optimizer statistics both understate."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from binwright.functions.columns import quoted

ROW_BYTES_COLUMN = "_uncompressed_row_bytes"

# Every field takes one 8-byte word; variable-length types add the size of their content.
_FIELD_BYTES = 8
_VARIABLE_LENGTH_TYPES = StringType | BinaryType | ArrayType | MapType | StructType


class TableSize(NamedTuple):
    """A table's row count and uncompressed size in bytes."""

    rows: int
    bytes: int


def with_row_bytes(df: DataFrame) -> DataFrame:
    """Add each row's estimated uncompressed size as ``ROW_BYTES_COLUMN``."""
    fields = [(F.col(quoted(field.name)), field.dataType) for field in df.schema]
    return df.withColumn(ROW_BYTES_COLUMN, _fields_bytes(fields))


def size_aggregates() -> list[Column]:
    """Return the row count and total bytes aggregates for a ``TableSize``. Requires ``ROW_BYTES_COLUMN``."""
    return [
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(ROW_BYTES_COLUMN), F.lit(0)).alias("bytes"),
    ]


def estimate_stored_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the compressed file size, not reduced for filters or aggregations."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _fields_bytes(fields: list[tuple[Column, DataType]]) -> Column:
    sizes = (
        _content_bytes(value, dtype)
        for value, dtype in fields
        if isinstance(dtype, _VARIABLE_LENGTH_TYPES)
    )
    return sum(
        (F.coalesce(size, F.lit(0)) for size in sizes),
        F.lit(_FIELD_BYTES * len(fields)).cast("long"),
    )


def _content_bytes(value: Column, dtype: DataType) -> Column:
    match dtype:
        case StructType():
            return _fields_bytes(
                [(value[field.name], field.dataType) for field in dtype]
            )
        case MapType():
            key_bytes = _content_bytes(F.map_keys(value), ArrayType(dtype.keyType))
            return key_bytes + _content_bytes(
                F.map_values(value), ArrayType(dtype.valueType)
            )
        case ArrayType(elementType=element_type) if isinstance(
            element_type, _VARIABLE_LENGTH_TYPES
        ):
            return F.aggregate(
                value,
                F.lit(0).cast("long"),
                lambda acc, x: acc + _fields_bytes([(x, element_type)]),
            )
        case ArrayType():
            return F.array_size(value).cast("long") * _FIELD_BYTES
    return F.octet_length(value)
