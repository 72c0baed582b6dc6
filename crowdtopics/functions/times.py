"""UTC time buckets, computed from epoch seconds so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def whole_second(instant: Column | str) -> Column:
    """Truncate ``instant`` to the second."""
    return F.timestamp_seconds(F.unix_seconds(instant))


def utc_hour(instant: Column | str) -> Column:
    """Truncate ``instant`` to the UTC hour."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(HOUR_SECONDS)))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / DAY_SECONDS).cast("int")
    )
