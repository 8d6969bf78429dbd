"""Date and timestamp expressions that are independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.functions.exact import as_column

PERIODS = ("day", "week", "month")


def date_literal(day: dt.date | None) -> Column:
    """Build a literal from a date found in the data. ``lit`` fails on a mistyped year such as 0025."""
    return F.lit(day and day.isoformat()).cast("date")


def period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate ``timestamp`` to the start date of its day, week (Monday), month or quarter."""
    day = as_column(timestamp).cast("date")
    return day if period == "day" else F.trunc(day, period)


def period_start_of(day: dt.date, period: str) -> dt.date:
    """Truncate a Python date like :func:`period_start`. ``period`` must be one of ``PERIODS``."""
    offset_days = {"day": 0, "week": day.weekday(), "month": day.day - 1}[period]
    return day - dt.timedelta(days=offset_days)


def day_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its day."""
    return as_column(timestamp).cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its hour."""
    return day_start(timestamp) + F.make_dt_interval(F.lit(0), F.hour(timestamp))
