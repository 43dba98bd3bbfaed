"""Calendar buckets of epoch seconds, computed in UTC whatever the session zone.

Hours, days and weeks are exact integer arithmetic on the epoch (``pmod``);
months go through a date built from the day number. None of these depend on
``spark.sql.session.timeZone``, so results are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
# 1970-01-01 was a Thursday; the first Monday of the epoch is four days later.
EPOCH_MONDAY_OFFSET = 4 * SECONDS_PER_DAY

GRAINS = ("hour", "day", "week", "month")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start_seconds(epoch_seconds, grain: str) -> Column:
    """Epoch second at which the UTC ``grain`` period containing the time starts."""
    t = _col(epoch_seconds).cast("long")
    if grain == "hour":
        return t - F.pmod(t, F.lit(SECONDS_PER_HOUR))
    if grain == "day":
        return t - F.pmod(t, F.lit(SECONDS_PER_DAY))
    if grain == "week":
        return t - F.pmod(t - EPOCH_MONDAY_OFFSET, F.lit(SECONDS_PER_WEEK))
    if grain == "month":
        return F.unix_date(F.trunc(utc_date(t), "month")).cast("long") * SECONDS_PER_DAY
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def bucket_start(epoch_seconds, grain: str) -> Column:
    """Start of the UTC ``grain`` period as a timestamp."""
    return F.timestamp_seconds(bucket_start_seconds(epoch_seconds, grain))


def utc_date(epoch_seconds) -> Column:
    """UTC calendar date of an epoch second."""
    t = _col(epoch_seconds).cast("long")
    return F.date_from_unix_date(((t - F.pmod(t, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int"))


def utc_hh_mm(epoch_seconds) -> Column:
    """UTC time of day as ``HH:mm`` (24-hour)."""
    t = _col(epoch_seconds).cast("long")
    sec_of_day = F.pmod(t, F.lit(SECONDS_PER_DAY))
    hh = F.lpad(((sec_of_day - F.pmod(sec_of_day, F.lit(3600))) / 3600).cast("int").cast("string"), 2, "0")
    minute = F.pmod(sec_of_day, F.lit(3600))
    mm = F.lpad(((minute - F.pmod(minute, F.lit(60))) / 60).cast("int").cast("string"), 2, "0")
    return F.concat(hh, F.lit(":"), mm)


def bucket_label(bucket_seconds, grain: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` for hourly buckets, ``yyyy-MM-dd`` for the rest (UTC)."""
    s = _col(bucket_seconds)
    day = F.date_format(utc_date(s), "yyyy-MM-dd")
    if grain == "hour":
        return F.concat(day, F.lit(" "), utc_hh_mm(s), F.lit(":00"))
    return day


def utc_day_of_week(epoch_seconds) -> Column:
    """Day of week in UTC, 1 for Sunday to 7 for Saturday."""
    return F.dayofweek(utc_date(epoch_seconds))
