"""Data quality views of the loaded price lines.

Each is a pair of partial aggregations (first over distinct lines, then per
ticker or ticker day), so repeats and hot tickers are combined map-side
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import parse_day
from closingbell.functions.text import parse_number
from closingbell.schemas import BAR_VALUES, DAILY_BARS


def quarantined_bars(bars: DataFrame) -> DataFrame:
    """Lines whose DATE is null, empty or not exactly yyyy-MM-dd naming a real
    day: every snapshot drops them, so they are set aside with all columns."""
    return bars.where(parse_day("DATE").isNull())


def late_bars(bars: DataFrame, days: int = 7) -> DataFrame:
    """Lines loaded more than ``days`` days after their trading day.

    days_late is the UTC calendar day of ``fetched_at`` minus DATE, computed
    from epoch microseconds so the session time zone does not matter.
    """
    day = parse_day("DATE")
    fetched_day = F.date_from_unix_date(
        F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int")
    )
    return (
        bars.where(day.isNotNull())
        .select("ticker", "DATE", "fetched_at", F.datediff(fetched_day, day).cast("int").alias("days_late"))
        .where(F.col("days_late") > days)
    )


def _distinct_lines(bars: DataFrame) -> DataFrame:
    cols = [f.name for f in DAILY_BARS.fields]
    return bars.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Ticker days (non-null DATE text) loaded in two or more versions.

    A version is a distinct OPEN..VOLUME combination, nulls equal to nulls.
    """
    per_version = (
        bars.where(F.col("DATE").isNotNull())
        .groupBy("ticker", "DATE", *BAR_VALUES)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return (
        per_version.groupBy("ticker", "DATE")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("n").alias("lines"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "ticker", "DATE", F.col("versions").cast("bigint"), F.col("lines").cast("bigint"),
            "first_fetched_at", "last_fetched_at",
        )
    )


def bar_quality(bars: DataFrame) -> DataFrame:
    """Per ticker: lines, bad dates, lines with a missing value, zero closes,
    repeated lines (lines minus distinct lines) and revised days (DATE texts
    with two or more distinct OPEN..VOLUME combinations)."""
    lines = _distinct_lines(bars)
    n = F.col("n")
    any_null = F.lit(False)
    for c in BAR_VALUES:
        any_null = any_null | F.col(c).isNull()
    per_ticker = lines.groupBy("ticker").agg(
        F.sum(n).alias("lines"),
        F.sum(F.when(parse_day("DATE").isNull(), n).otherwise(0)).alias("bad_dates"),
        F.sum(F.when(any_null, n).otherwise(0)).alias("null_values"),
        F.sum(F.when(parse_number("CLOSE") == 0, n).otherwise(0)).alias("zero_closes"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_lines"),
    )
    # Versions of a ticker day: distinct OPEN..VOLUME combinations, counted
    # as distinct structs (nulls equal), so one shuffle keyed on the day.
    revised = (
        lines.where(F.col("DATE").isNotNull())
        .groupBy("ticker", "DATE")
        .agg(F.count_distinct(F.struct(*BAR_VALUES)).alias("versions"))
        .where(F.col("versions") >= 2)
        .groupBy("ticker")
        .agg(F.count(F.lit(1)).alias("revised_days"))
    )
    return per_ticker.join(revised, "ticker", "left").select(
        "ticker",
        *[F.col(c).cast("bigint").alias(c) for c in ["lines", "bad_dates", "null_values", "zero_closes", "repeated_lines"]],
        F.coalesce(F.col("revised_days"), F.lit(0)).cast("bigint").alias("revised_days"),
    )
