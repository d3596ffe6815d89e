"""Date and clock helpers.

The run clock ``as_of`` is always handled on the driver as an aware UTC datetime and
turned into literals, so no value depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def as_utc(as_of: dt.datetime | str) -> dt.datetime:
    """Normalise a run clock to an aware UTC datetime; naive values are taken as UTC."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def day_start_micros(as_of: dt.datetime | str) -> int:
    """UTC midnight that starts as_of's UTC day, in epoch microseconds."""
    d = as_utc(as_of).date()
    midnight = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    return (midnight - _EPOCH) // dt.timedelta(microseconds=1)


def shard_suffix(as_of: dt.datetime | str, days_back: int = 0) -> str:
    """yyyyMMdd of as_of's UTC date less some days."""
    return (as_utc(as_of).date() - dt.timedelta(days=days_back)).strftime("%Y%m%d")


def suffix_start_micros(suffix: str) -> int:
    d = dt.datetime.strptime(suffix, "%Y%m%d").replace(tzinfo=dt.timezone.utc)
    return (d - _EPOCH) // dt.timedelta(microseconds=1)


def parse_event_date(text: str | Column) -> Column:
    """yyyyMMdd text to a date; text that is not a valid date of that form raises an error."""
    c = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_date(c, "yyyyMMdd")
    return F.when(
        c.isNotNull() & (~c.rlike("^[0-9]{8}\\z") | parsed.isNull()),
        F.raise_error(F.concat(F.lit("invalid event_date text: "), c)),
    ).otherwise(parsed)


def window_columns(as_of: Column, lookback_days: int = 2) -> list[Column]:
    """Per-run shard window and cutoff, computed from a UTC timestamp column.

    ``unix_micros`` and ``to_date`` of a timestamp shifted to UTC give the same values in any
    session time zone.
    """
    utc_day = F.to_date(F.to_utc_timestamp(as_of, F.current_timezone()))
    return [
        F.date_format(F.date_sub(utc_day, lookback_days), "yyyyMMdd").alias("first_shard"),
        F.date_format(utc_day, "yyyyMMdd").alias("last_shard"),
        (F.unix_date(utc_day).cast("bigint") * F.lit(86_400_000_000)).alias("cutoff_us"),
    ]
