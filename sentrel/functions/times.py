"""Calendar units in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600_000_000
DAY = 24 * HOUR


def utc_hour(time: str) -> Column:
    """The start of the UTC hour of a timestamp column."""
    micros = F.unix_micros(F.col(time))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR)))


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp column."""
    micros = F.unix_micros(F.col(time))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(DAY))) / DAY).cast("int"))
