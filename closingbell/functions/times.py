"""Helpers for local wall-clock times, independent of the session and system time zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, regexp_extract


def timestamp_ntz_literal(value: dt.date | dt.datetime) -> Column:
    """Build a `timestamp_ntz` literal; a date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def is_on_date(column: str, day: dt.date) -> Column:
    """Return true if the timestamp falls on `day`. Uses a range filter to allow predicate pushdown."""
    return (col(column) >= timestamp_ntz_literal(day)) & (
        col(column) < timestamp_ntz_literal(day + dt.timedelta(days=1))
    )


def date_of(column: str) -> Column:
    return col(column).cast("date")


def written_date(text: Column) -> Column:
    """Parse the leading yyyy-mm-dd date of an ISO string, or return null.

    Any UTC offset is ignored because bars are dated in the exchange's local time.
    """
    return regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )


def age_hours(timestamp: Column, as_of: dt.datetime) -> Column:
    """Return the fractional hours from `timestamp` to `as_of`; a date is interpreted as midnight."""
    seconds = (timestamp_ntz_literal(as_of) - timestamp.cast("timestamp_ntz")).cast(
        "decimal(20,6)"
    )
    return seconds.cast("double") / 3600
