"""Normalization of seed and bin names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from binwright.functions.columns import ColumnOrName, as_column

MISSING_NAME = "NAN"

# Unicode whitespace plus the four ASCII separator control characters.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x10000))))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether text is empty or all whitespace, stopping at the first non-whitespace character."""
    return ~as_column(text).rlike(f"[^{WHITESPACE}]")


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and uppercase a name, replacing null with ``NAN``."""
    return F.coalesce(F.upper(F.btrim(name, F.lit(WHITESPACE))), F.lit(MISSING_NAME))
