"""Strict calendar dates and period keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: str | Column) -> Column:
    """The date named by text of exactly the form yyyy-MM-dd, else NULL.

    Unpadded (``2024-3-5``), impossible (``2024-02-30``), other layouts
    (``03/05/2024``), signed years and padded text (`` 2024-03-05``) all give NULL.
    The cast reads this one form much faster than a format pattern does.
    """
    text = _c(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def year_key(day: str | Column) -> Column:
    """``2017-03-01`` gives the text ``2017``."""
    return F.lpad(F.year(_c(day)).cast("string"), 4, "0")


def month_number(day: str | Column) -> Column:
    """An integer that orders calendar months: year * 100 + month."""
    d = _c(day)
    return F.year(d) * 100 + F.month(d)


def month_text(month: str | Column) -> Column:
    """A month number as ``yyyyMM`` text, e.g. ``201703``."""
    return F.lpad(_c(month).cast("string"), 6, "0")


def year_text(year: str | Column) -> Column:
    return F.lpad(_c(year).cast("string"), 4, "0")


def year_month_key(day: str | Column) -> Column:
    """``2017-03-01`` gives the text ``201703``."""
    return month_text(month_number(day))


def date_is_after(first: str | Column, second: str | Column) -> Column:
    """True when the first yyyy-MM-dd text names a later day than the second."""
    return parse_day(first) > parse_day(second)
