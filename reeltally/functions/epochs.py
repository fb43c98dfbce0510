"""UTC date arithmetic on Unix epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
LAST_SECOND_OF_2099 = 4_102_444_799


def is_plausible_epoch(epoch: Column) -> Column:
    """Check that an epoch is in range, rejecting common bad values: zero, and milliseconds passed as seconds."""
    return epoch.between(1, LAST_SECOND_OF_2099)


def period_number(epoch: Column, period_seconds: int) -> Column:
    """Return the number of complete periods of ``period_seconds`` since the Unix epoch."""
    return F.floor(epoch / period_seconds)


def utc_day(epoch: Column) -> Column:
    return F.date_from_unix_date(period_number(epoch, SECONDS_PER_DAY).try_cast("int"))


def utc_month(epoch: Column) -> Column:
    """Return the first day of the month in UTC."""
    return F.trunc(utc_day(epoch), "month")
