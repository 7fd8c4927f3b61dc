"""Typed literals for range bounds and cursor encodings.

Bounds are passed to filters as literals of the column's own type, so that
Parquet and JDBC sources receive them as pushed filters and no value is cast
per row.  Time cursors are stored as integers (epoch milliseconds, as the
watermark history stores them); the conversions below are exact and do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    return value


def epoch_millis(value: dt.datetime | str) -> int:
    """Zone-less timestamp -> epoch milliseconds, rounded down."""
    delta = to_datetime(value) - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000


def from_epoch_millis(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=int(ms))


def bound_literal(value, data_type: str) -> Column:
    """Literal for comparing with a column of ``data_type`` (simpleString)."""
    if value is None:
        return F.lit(None)
    if data_type == "timestamp_ntz":
        return ntz(value)
    if data_type == "timestamp":
        return F.lit(to_datetime(value))
    if data_type == "date":
        return F.lit(to_datetime(value).date())
    return F.lit(value).cast(data_type)
