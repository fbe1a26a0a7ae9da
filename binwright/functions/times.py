"""UTC date and time arithmetic, independent of the session time zone. Durations are in microseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from binwright.functions.columns import ColumnOrName

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_start(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period_micros)))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (F.unix_micros(period_start(timestamp, DAY)) / DAY).cast("int")
    )


def elapsed_time(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)
