"""The reporting calendar as column expressions.

Every function maps a date column to period bounds, so the same code tags a
fact table by period, lists the bounds for many reporting dates in one job,
or, applied to a literal date, folds into constants that Spark pushes down to
the scan.  Bounds are inclusive dates.

Grains:

* ``week``: Monday to Sunday; the previous week ends the day before.
* ``month``: the calendar month and the month before.
* ``quarter``: the calendar quarter and the quarter before.
* ``quarter_legacy``: the calendar quarter; the previous period is October to
  December of the year before for dates in January to March, and otherwise the
  quarter before moved back one more year.
* ``ytd``: 1 January to the date, against the whole previous year.
* ``year``: the calendar year and the year before.

The fiscal year starts on 1 October and is named by the calendar year it ends
in; its quarters are Q1 (Oct-Dec), Q2 (Jan-Mar), Q3 (Apr-Jun) and Q4 (Jul-Sep).
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("week", "month", "quarter", "quarter_legacy", "ytd", "year")
REPORT_GRAINS = ("week", "month", "quarter", "ytd", "year")

# How period ends compare with timestamps: "day" admits the whole last day
# (t < end + 1 day); "midnight" admits it only up to 00:00 (t <= end).
BOUNDS = ("day", "midnight")

FISCAL_YEAR_START_MONTH = 10


class Period(NamedTuple):
    start: Column
    end: Column
    previous_start: Column
    previous_end: Column


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_timestamp_strict(c: Column | str) -> Column:
    """Timestamps (without time zone) from a text, date or timestamp column.

    Text that is not a time fails the query instead of turning into a null,
    whatever the session's ANSI setting; nulls stay null.
    """
    col = _col(c)
    parsed = col.try_cast("timestamp_ntz")
    bad = col.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("not a timestamp: "), col.cast("string")))).otherwise(parsed)


def as_date(value: str | dt.date | Column) -> Column:
    """A date literal (or column) for calendar expressions."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def period_bounds(d: Column | str, grain: str) -> Period:
    """Current and previous period bounds of date ``d`` for ``grain``."""
    d = _col(d)
    if grain == "week":
        s = F.date_trunc("week", d).cast("date")
        return Period(s, F.date_add(s, 6), F.date_sub(s, 7), F.date_sub(s, 1))
    if grain == "month":
        s = F.trunc(d, "month")
        return Period(s, F.last_day(d), F.add_months(s, -1), F.date_sub(s, 1))
    if grain == "quarter":
        s = F.trunc(d, "quarter")
        return Period(s, F.last_day(F.add_months(s, 2)), F.add_months(s, -3), F.date_sub(s, 1))
    if grain == "quarter_legacy":
        s = F.trunc(d, "quarter")
        prev = F.add_months(s, F.when(F.quarter(d) == 1, F.lit(-3)).otherwise(F.lit(-15)))
        return Period(s, F.last_day(F.add_months(s, 2)), prev, F.last_day(F.add_months(prev, 2)))
    if grain == "ytd":
        s = F.trunc(d, "year")
        return Period(s, d, F.add_months(s, -12), F.date_sub(s, 1))
    if grain == "year":
        s = F.trunc(d, "year")
        return Period(s, F.make_date(F.year(d), F.lit(12), F.lit(31)), F.add_months(s, -12), F.date_sub(s, 1))
    raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")


def week_start(d: Column | str) -> Column:
    """The Monday of the week holding ``d``."""
    return F.date_trunc("week", _col(d)).cast("date")


def fiscal_year(d: Column | str) -> Column:
    """The fiscal year holding ``d``, named by the calendar year it ends in."""
    return F.year(F.add_months(_col(d), 13 - FISCAL_YEAR_START_MONTH))


def fiscal_quarter_number(d: Column | str) -> Column:
    return F.quarter(F.add_months(_col(d), 13 - FISCAL_YEAR_START_MONTH))


def fiscal_quarter(d: Column | str) -> Column:
    """'Q1' to 'Q4' of the fiscal year holding ``d``."""
    return F.concat(F.lit("Q"), fiscal_quarter_number(d).cast("string"))


def day_after(d: Column) -> Column:
    """Midnight after date ``d``, as a timestamp without zone."""
    return F.date_add(d, 1).cast("timestamp_ntz")


def midnight(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def before_end(ts: Column | str, end: Column, bound: str = "day") -> Column:
    """``ts`` falls before the end of period end ``end`` under ``bound``."""
    ts = _col(ts)
    if bound == "day":
        return ts < day_after(end)
    if bound == "midnight":
        return ts <= midnight(end)
    raise ValueError(f"unknown bound {bound!r}; expected one of {BOUNDS}")


def within(ts: Column | str, start: Column, end: Column, bound: str = "day") -> Column:
    """``ts`` falls inside the inclusive period [start, end] under ``bound``."""
    ts = _col(ts)
    return (ts >= midnight(start)) & before_end(ts, end, bound)
