"""Null fills and number parsing on text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_na_text(c: str | Column) -> Column:
    """NULL becomes ``"N/A"``; any other text, empty included, is kept."""
    return F.coalesce(_c(c), F.lit(NOT_AVAILABLE))


def fill_zero_text(c: str | Column) -> Column:
    """NULL becomes ``"0"``; any other text is kept as it is."""
    return F.coalesce(_c(c), F.lit("0"))


def parse_number(c: str | Column) -> Column:
    """A double from text after trimming spaces; NULL when it is not a number."""
    return F.trim(_c(c)).try_cast("double")


def plain_number(c: str | Column) -> Column:
    """A double from digits with at most one point and one minus sign before
    them, spaces around it ignored; NULL for any other text."""
    return F.when(_c(c).rlike(r"^ *-?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"), F.trim(_c(c)).try_cast("double"))


def ticker_of_path(path: str | Column) -> Column:
    """The directory ticker of ``<ticker>/<file>``: the path up to the first '/'."""
    return F.substring_index(_c(path), "/", 1)
