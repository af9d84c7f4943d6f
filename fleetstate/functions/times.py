"""Time helpers: whole seconds, epoch milliseconds and intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_seconds(ts: Column) -> Column:
    """Truncate a timestamp to whole seconds, as the store keeps registry and message times."""
    return F.date_trunc("second", ts)


def epoch_ms(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_millis(ts)


def from_epoch_ms(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def plus_seconds(ts: Column, seconds: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal; naive datetimes are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")
