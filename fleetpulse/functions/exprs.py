"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """Accept a ``datetime.date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lit_date(value: DateLike) -> Column:
    """A DATE literal, so that filters on date columns prune Parquet partitions."""
    return F.lit(as_date(value))


def rnd(col: Column | str, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals.

    The value is scaled, rounded to the nearest even integer with ``rint`` and
    scaled back, so 2.5 -> 2, 0.125 -> 0.12 and 1.015 -> 1.01 (the double
    nearest 1.015 lies just below it). Spark's own ``round`` rounds half up.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = F.lit(float(10**digits))
    return F.rint(c.cast("double") * scale) / scale


def money_sum(col: Column | str) -> Column:
    """Exact decimal sum of a money column, 0 when every value is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0))


def as_double(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the divisor is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def exact_mean(col: Column | str) -> Column:
    """Mean of the non-null values: exact decimal sum divided by their count."""
    c = F.col(col) if isinstance(col, str) else col
    return safe_ratio(F.sum(c).cast("double"), F.count(c))


def week_start(col: Column | str) -> Column:
    """The Monday on or before a date, as a DATE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "week")


def monday_on_or_before(value: DateLike) -> dt.date:
    d = as_date(value)
    return d - dt.timedelta(days=d.weekday())


def utc_hour(col: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.pmod(F.unix_seconds(c), F.lit(86400)) / F.lit(3600)).cast("int")


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
