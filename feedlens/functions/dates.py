"""Date parameters and date predicates.

The report is parameterised by an explicit report date ``as_of``; nothing
reads the wall clock.  Predicates compare the raw ``time`` column with a
midnight literal of type ``timestamp_ntz`` so that the Parquet reader receives
them as row-group filters; a predicate on ``trunc(to_date(time), 'week')``
would push nothing down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """A ``datetime.date`` from a date or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def monday_of(value: DateLike) -> dt.date:
    """The Monday on or before ``value``: the start of its Monday-to-Sunday week."""
    d = as_date(value)
    return d - dt.timedelta(days=d.weekday())


def retention_window(as_of: DateLike, lookback_days: int = 20) -> tuple[dt.date, dt.date]:
    """First and last day of the retention window: the ``lookback_days + 1`` days before ``as_of``."""
    last = as_date(as_of) - dt.timedelta(days=1)
    return last - dt.timedelta(days=lookback_days), last


def date_lit(value: DateLike) -> Column:
    return F.lit(as_date(value))


def midnight(value: DateLike) -> Column:
    """Midnight at the start of ``value`` as a ``timestamp_ntz`` literal."""
    return F.lit(as_date(value).isoformat() + " 00:00:00").cast("timestamp_ntz")


def time_before(value: DateLike, column: str = "time", date_column: str = "event_date") -> Column:
    """Rows dated strictly before ``value``.

    The bound is stated on both ``time`` (row-group statistics of the raw
    logs) and ``event_date`` (the partition column of a stored activity
    table), so either layout skips what it can; on a table where
    ``event_date`` is derived from ``time`` the second test is redundant.
    """
    return (F.col(column) < midnight(value)) & (F.col(date_column) < date_lit(value))


def time_within(first: DateLike, last: DateLike, column: str = "time",
                date_column: str = "event_date") -> Column:
    """Rows dated from ``first`` to ``last``, both days included (see ``time_before``)."""
    after_last = as_date(last) + dt.timedelta(days=1)
    return ((F.col(column) >= midnight(first)) & (F.col(column) < midnight(after_last))
            & F.col(date_column).between(date_lit(first), date_lit(last)))


def week_start(column: str | Column = "event_date") -> Column:
    """Monday on or before the date (Spark weeks start on Monday)."""
    return F.trunc(F.col(column) if isinstance(column, str) else column, "week")


def iso_weekday(column: str | Column = "time") -> Column:
    """1 for Monday through 7 for Sunday."""
    c = F.col(column) if isinstance(column, str) else column
    return (F.weekday(c) + 1).cast("int")
