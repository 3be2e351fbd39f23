"""Reporting dates and date expressions.

Parameters such as the reporting date are Python dates; their derived bounds
are computed once on the client and passed to Spark as literals, so Catalyst
folds them and pushes them into the Parquet scans.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_months(d: date, months: int) -> date:
    """Shift a date by whole months, clamping the day to the month's length."""
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    day = min(d.day, calendar.monthrange(year, month + 1)[1])
    return date(year, month + 1, day)


def add_years(d: date, years: int) -> date:
    return add_months(d, 12 * years)


def month_first(d: date) -> date:
    return d.replace(day=1)


def month_last(d: date) -> date:
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def previous_month_end(as_of: date) -> date:
    """Last day of the month before `as_of`."""
    return month_first(as_of) - timedelta(days=1)


@dataclass(frozen=True)
class ReportingDates:
    """The nine window bounds of a reporting date, for years N, N-1 and N-2."""

    as_of: date
    year_start: date
    last_month_start: date
    last_month_end: date
    year_start_py: date
    last_month_start_py: date
    last_month_end_py: date
    year_start_ppy: date
    last_month_start_ppy: date
    last_month_end_ppy: date


def reporting_dates(as_of: date, last_month_lag: int = 1) -> ReportingDates:
    """Year start, last month's start and last month's end for N, N-1, N-2.

    `last_month_lag` says how many months back "last month" starts. Earlier
    years' bounds are this year's, moved by whole years: 28 February stays 28
    February in a leap year.
    """
    ys = date(as_of.year, 1, 1)
    lms = add_months(month_first(as_of), -last_month_lag)
    lme = previous_month_end(as_of)
    return ReportingDates(
        as_of,
        ys,
        lms,
        lme,
        add_years(ys, -1),
        add_years(lms, -1),
        add_years(lme, -1),
        add_years(ys, -2),
        add_years(lms, -2),
        add_years(lme, -2),
    )


def with_reporting_dates(df: DataFrame, as_of: date, last_month_lag: int = 1) -> DataFrame:
    """Adds the nine reporting bounds of `as_of` as date columns."""
    rd = reporting_dates(as_of, last_month_lag)
    names = [n for n in rd.__dataclass_fields__ if n != "as_of"]
    return df.withColumns({n: F.lit(getattr(rd, n)) for n in names})


def month_label(c: Column | str, prefix: str = "M-") -> Column:
    """'M-01' … 'M-12' for a date."""
    return F.concat(F.lit(prefix), F.date_format(c, "MM"))


def in_ranges(c: Column | str, ranges) -> Column:
    """True when `c` lies in one of the inclusive (start, end) ranges."""
    col = F.col(c) if isinstance(c, str) else c
    cond = None
    for lo, hi in ranges:
        part = col.between(F.lit(lo), F.lit(hi))
        cond = part if cond is None else (cond | part)
    return cond if cond is not None else F.lit(False)


def day_range_filter(c: Column | str, start: date | None, end: date | None) -> Column:
    """Inclusive day range; an open bound is unbounded."""
    col = F.col(c) if isinstance(c, str) else c
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= F.lit(start))
    if end is not None:
        cond = cond & (col <= F.lit(end))
    return cond
