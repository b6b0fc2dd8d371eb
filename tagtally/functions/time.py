"""Epoch-millisecond to calendar conversions, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
# the instants a calendar date of years 1 to 9999 can hold.
EPOCH_MS_MIN = -62_135_596_800_000
EPOCH_MS_MAX = 253_402_300_799_999

_NTZ_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_day(epoch_ms: Column | str, tz: str = "UTC") -> Column:
    """Proleptic Gregorian date of an epoch-millisecond instant seen in ``tz``.

    UTC days are plain integer arithmetic. Other zones go through a
    zone-less timestamp and ``convert_timezone``, so the session time zone
    never enters.
    """
    ms = _col(epoch_ms)
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))
    ntz = F.timestamp_add("MILLISECOND", ms, F.expr(_NTZ_EPOCH))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), ntz))


def day_label(day: Column | str) -> Column:
    """``dd/MM/yyyy`` with zero padding."""
    return F.date_format(_col(day), "dd/MM/yyyy")


def epoch_hour_start(epoch_ms: Column | str) -> Column:
    """The instant rounded down to a whole UTC hour, as a TIMESTAMP."""
    ms = _col(epoch_ms)
    return F.timestamp_millis(F.floor(ms / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
