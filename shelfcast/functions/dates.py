"""Run-clock arithmetic and day-first date parsing.

Trailing windows are resolved to a plain date on the driver from the run's
``as_of`` parameter (a scalar, not table data), so the comparison against the
bare ``posting_date`` column reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF


def parse_as_of(as_of: datetime | date | str | None) -> datetime:
    """Accept a datetime, a date (taken at midnight) or ISO text; None is the default clock."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, date):
        return datetime.combine(as_of, time())
    return datetime.fromisoformat(str(as_of).strip()).replace(tzinfo=None)


def minus_months(ts: datetime, months: int) -> datetime:
    """``ts`` minus calendar months, the day clamped to the month end, time kept."""
    index = ts.year * 12 + (ts.month - 1) - months
    year, month = divmod(index, 12)
    month += 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


def window_start(as_of: datetime | date | str | None, months: int) -> date:
    """First posting date inside the trailing window of ``months`` months.

    A line is in the window when its date, read as midnight, is on or after
    ``as_of`` minus the months.  A cut-off with a time of day therefore leaves
    its own day out.
    """
    cut = minus_months(parse_as_of(as_of), months)
    day = cut.date()
    return day if cut.time() == time() else day + timedelta(days=1)


def in_window(posting_date: Column | str, as_of, months: int) -> Column:
    """Predicate for the trailing window; no upper bound, so future-dated lines count."""
    col = F.col(posting_date) if isinstance(posting_date, str) else posting_date
    return col >= F.lit(window_start(as_of, months))


def month_end_noon(year: int, month: int) -> datetime:
    """The run clock of a month-end report: the month's last day at 12:00."""
    return datetime(year, month, calendar.monthrange(year, month)[1], 12, 0, 0)


def month_range(first: date, last: date) -> list[date]:
    """First days of every month from ``first``'s month to ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


# Day-first text dates accepted from the sales export: d/M/yyyy, d-M-yyyy and
# ISO yyyy-MM-dd (day and month of one or two digits in the day-first forms).
DAYFIRST_PATTERNS = (
    r"^(\d{1,2})/(\d{1,2})/(\d{4})$",
    r"^(\d{1,2})-(\d{1,2})-(\d{4})$",
)
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})$"


def parse_dayfirst(text: Column) -> Column:
    """Date from day-first or ISO text; NULL when the text is no real date.

    Day, month and year are taken with regular expressions, rebuilt as ISO
    text and parsed with ``try_to_date``, so 31/02/2024 and 04/13/2024 give
    NULL instead of a shifted date; the caller decides whether NULL is an error.
    """
    slash, dash = DAYFIRST_PATTERNS

    def build(pattern: str, d: int, m: int, y: int) -> Column:
        def part(i: int, width: int) -> Column:
            return F.lpad(F.regexp_extract(text, pattern, i), width, "0")

        iso = F.concat_ws("-", part(y, 4), part(m, 2), part(d, 2))
        return F.when(text.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd"))

    return F.coalesce(
        build(slash, 1, 2, 3),
        build(dash, 1, 2, 3),
        build(ISO_PATTERN, 3, 2, 1),
    )
