"""Helpers for parsing free-text release dates and bucketing timestamps in UTC."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    when,
)

from reelscore.functions.columns import ColumnLike, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_date_param(date_str: str) -> datetime.date:
    """Parse a parameter that must be a valid, zero-padded ``yyyy-MM-dd`` date."""
    try:
        date = datetime.date.fromisoformat(date_str)
    except (TypeError, ValueError):
        date = None
    if date is None or date.isoformat() != date_str:
        raise ValueError(f"expected a real yyyy-MM-dd date, got {date_str!r}")
    return date


def released_between(
    start: str, end: str, release_date: ColumnLike = "release_date"
) -> Column:
    """Check whether the release date is in the inclusive range. Compares strings to allow predicate pushdown."""
    return as_column(release_date).between(
        parse_date_param(start).isoformat(), parse_date_param(end).isoformat()
    )


def parse_release_date(release_date: ColumnLike = "release_date") -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for other formats and invalid dates."""
    date_str = as_column(release_date)
    return when(
        date_str.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), date_str.try_cast("date")
    )


def release_year(release_date: ColumnLike = "release_date") -> Column:
    """Extract a movie's release year from the result of ``parse_release_date``."""
    return F.year(parse_release_date(release_date))


def album_year(release_date: ColumnLike) -> Column:
    """Extract an album's release year. The date may have year or month precision, and ``0000`` means unknown."""
    return regexp_extract(release_date, r"\A(?!0000)\d{4}", 0).try_cast("int")


def decade(year: ColumnLike) -> Column:
    """Round the year down to a multiple of ten."""
    return (floor(as_column(year) / 10) * 10).cast("int")


def time_bucket(instant: ColumnLike, bucket_micros: int) -> Column:
    """Return the index of the timestamp's bucket, counting intervals of ``bucket_micros`` from the epoch."""
    epoch_micros = unix_micros(instant)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(bucket_micros)), lit(bucket_micros)
    )


def utc_day(instant: ColumnLike) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(time_bucket(instant, MICROS_PER_DAY).cast("int"))


def utc_hour(instant: ColumnLike) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return timestamp_micros(time_bucket(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR)
