"""Pack and unpack the extra columns of runs from files with differing schemas.

A run's ``extras`` array holds its non-null extra values as strings, sorted by ``key``, so that runs with the same
extra values have equal arrays regardless of their source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.functions.columns import quoted, named_struct
from binwright.schema import EXPORT_COLUMNS, RUN_COLUMNS

MAX_EXTRA_COLUMNS = 10_000

_ENTRIES_SCHEMA = "array<struct<key: string, value: string>>"


def from_entries(entries: Column) -> Column:
    """Build ``extras`` from a record's ``key``/``value`` entries, excluding null values and required columns."""
    typed = entries.cast(_ENTRIES_SCHEMA)
    extra_entries = F.filter(
        typed,
        lambda entry: entry["value"].isNotNull() & ~entry["key"].isin(*EXPORT_COLUMNS),
    )
    return F.sort_array(extra_entries).alias("extras")


def pack_columns(runs: DataFrame) -> DataFrame:
    """Pack the extra columns into a single ``extras`` column."""
    extra_columns = [name for name in runs.columns if name.lower() not in RUN_COLUMNS]
    entries = (
        named_struct(key=F.lit(name), value=F.col(quoted(name)).cast("string"))
        for name in extra_columns
    )
    return runs.select(*RUN_COLUMNS, from_entries(F.array(*entries)))


def unpack_columns(runs: DataFrame) -> DataFrame:
    """Unpack ``extras`` into one column per key."""
    extras_map = F.map_from_entries("extras")
    return runs.select(
        *RUN_COLUMNS,
        *(
            F.try_element_at(extras_map, F.lit(name)).alias(name)
            for name in names(runs)
        ),
    )


def names(runs: DataFrame) -> list[str]:
    """Return the sorted names of the extra columns that have a non-null value.

    Raises ``ValueError`` if there are more than ``MAX_EXTRA_COLUMNS``.
    """
    key_rows = (
        runs.select(F.explode("extras.key"))
        .distinct()
        .limit(MAX_EXTRA_COLUMNS + 1)
        .collect()
    )
    if len(key_rows) > MAX_EXTRA_COLUMNS:
        raise ValueError(f"The runs have more than {MAX_EXTRA_COLUMNS} extra columns.")
    return sorted(name for (name,) in key_rows)
