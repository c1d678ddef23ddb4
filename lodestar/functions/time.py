"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    )


def time_bucket(ts: Column | str, micros: int) -> Column:
    """Integer bucket number of an instant for buckets of ``micros`` length."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(micros))
