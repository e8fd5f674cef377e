"""Date and time expressions. Timestamps are TIMESTAMP_NTZ, and nothing here depends on the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    floor,
    lit,
    month,
    try_make_timestamp_ntz,
    unix_date,
    when,
    year,
)


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer ``yyyyMMdd`` key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def day_of_key(key: Column) -> Column:
    """Convert an integer ``yyyyMMdd`` key to a date, or null if it is not a valid date."""
    fields = ((key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100)
    return when(
        key.between(1_01_01, 9999_12_31),
        try_make_timestamp_ntz(*fields, *[lit(0)] * 3).cast("date"),
    )


def month_index(date_col: Column) -> Column:
    """Return an index that increases by one with each calendar month."""
    return year(date_col) * 12 + month(date_col)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def time_bucket_index(time: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing a timestamp, at whole-second precision."""
    seconds = unix_date(time.cast("date")).cast("long") * 86_400 + (
        time - _truncate_to_day(time)
    ).cast("long")
    return floor(seconds / bucket_size.total_seconds())


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return _truncate_to_day(time) + (time - _truncate_to_day(time)).cast(
        "interval hour"
    )


def _truncate_to_day(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz")
