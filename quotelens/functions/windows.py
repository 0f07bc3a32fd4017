"""Look-back windows ending at an as-of date.

All metrics share these definitions, so a window means the same thing everywhere:

* ``today``: the as-of date itself.
* ``week``: starts 7 days before the as-of date.
* ``month`` / ``year``: start one or twelve calendar months before, with the day
  clamped to the month's end (31 March minus a month is 28 or 29 February).
* ``ytd``: starts on 1 January of the as-of year, always inclusive.
* ``since``: starts on a given date, always inclusive.

A window's start is open or closed (``inclusive``). Its end is the as-of date,
unless ``compat`` is set: then no window has an end and ``today`` counts trades
dated after the as-of date, which is how the original service counted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("today", "week", "month", "year", "ytd", "since")


def as_date_column(value) -> Column:
    """A literal date column from a date, an ISO string or a column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def window_start(kind: str, as_of, since=None) -> Column:
    """First date of a window (before the open/closed rule applies)."""
    d = as_date_column(as_of)
    if kind == "today":
        return d
    if kind == "week":
        return F.date_sub(d, 7)
    if kind == "month":
        return F.add_months(d, -1)
    if kind == "year":
        return F.add_months(d, -12)
    if kind == "ytd":
        return F.trunc(d, "year")
    if kind == "since":
        if since is None:
            raise ValueError("window 'since' needs a start date")
        return as_date_column(since)
    raise ValueError(f"unknown window {kind!r}; expected one of {KINDS}")


def in_window(
    date_col: Column | str,
    as_of,
    kind: str,
    inclusive: bool = False,
    since=None,
    compat: bool = False,
) -> Column:
    """Predicate: the date lies inside the window ending at ``as_of``."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    end = as_date_column(as_of)
    if kind == "today":
        return d > end if compat else d == end
    start = window_start(kind, as_of, since)
    closed = inclusive or kind in ("ytd", "since")
    lower = d >= start if closed else d > start
    return lower if compat else lower & (d <= end)


@dataclass(frozen=True)
class Lookback:
    """A named window: kind plus open/closed start, as a reusable value."""

    kind: str
    inclusive: bool = False
    since: object = None

    def predicate(self, date_col, as_of, compat: bool = False) -> Column:
        return in_window(date_col, as_of, self.kind, self.inclusive, self.since, compat)

    def first_day(self, as_of) -> Column:
        """The earliest date the window can hold (for pushing a filter to the scan)."""
        start = window_start(self.kind, as_of, self.since)
        closed = self.inclusive or self.kind in ("ytd", "since", "today")
        return start if closed else F.date_add(start, 1)
