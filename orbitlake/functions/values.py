"""Lenient value parsing used wherever landed data is loosely typed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; Spark otherwise treats NaN as a value."""
    return F.nanvl(col, F.lit(None).cast("double"))


def lenient_double(text: Column) -> Column:
    """A string (or number) to double after trimming blanks; empty, blank,
    non-numeric or NaN gives NULL. Forms like ``.05`` parse."""
    s = F.trim(text.cast("string"))
    # The cast alone would also read Java literals such as 1d and 2f.
    return F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), s.try_cast("double"))


def strict_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` string that names a real calendar day, else NULL."""
    s = text.cast("string")
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def as_date(value: str | dt.date | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(day: str | dt.date) -> Column:
    """00:00 UTC of ``day`` as a timestamp literal, independent of the session zone."""
    d = as_date(day)
    epoch = (d - dt.date(1970, 1, 1)).days * 86_400
    return F.timestamp_seconds(F.lit(epoch))


def date_lit(day: str | dt.date) -> Column:
    return F.lit(as_date(day)).cast("date")
