"""Time labels of epoch seconds.

The counting job labels each event with a local wall-clock time
(``yyyy-MM-dd HH:mm:ss``), its day and its minute (``HH_mm``).  The time is
computed from a ``TIMESTAMP_NTZ`` so that the result depends only on the
epoch and the requested zone, never on the session's own time zone, and so
that times in a daylight-saving gap are never shifted by formatting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def local_datetime(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` in zone ``tz`` of an epoch second."""
    utc = F.timestamp_add("SECOND", epoch_seconds, F.expr(_EPOCH_NTZ))
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_time_text(epoch_seconds: Column, tz: str = "UTC") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch second in zone ``tz``."""
    return local_datetime(epoch_seconds, tz).cast("string")


def day_of(time_text: Column) -> Column:
    """``yyyy-MM-dd`` part of a ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.substring(time_text, 1, 10)


def minute_label(time_text: Column) -> Column:
    """``HH_mm`` label of a ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.concat(F.substring(time_text, 12, 2), F.lit("_"), F.substring(time_text, 15, 2))


def utc_day(epoch_seconds: Column) -> Column:
    """UTC ``yyyy-MM-dd`` of an epoch second."""
    return day_of(local_time_text(epoch_seconds, "UTC"))


def instant(epoch_seconds: Column) -> Column:
    """The instant (``TIMESTAMP``) of an epoch second."""
    return F.timestamp_seconds(epoch_seconds)


def utc_date_of(ts: Column) -> Column:
    """UTC calendar date of a ``TIMESTAMP``, whatever the session zone."""
    return F.to_date(local_datetime(F.unix_seconds(ts), "UTC"))


def seconds_between(later: Column, earlier_epoch_seconds: Column) -> Column:
    """``later`` (a ``TIMESTAMP``) minus an epoch second, in fractional seconds."""
    return F.unix_micros(later).cast("double") / 1e6 - earlier_epoch_seconds.cast("double")
