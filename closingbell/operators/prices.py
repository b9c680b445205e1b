"""Price snapshots: per ticker, the bars of the current and previous year and
month that hold data, and the latest bars.

Design for scale.  Per-ticker anchors come from one aggregation (partial,
map-side combined, so a ticker with a third of all lines costs no more than
any other) into a table of one row per ticker, which is written to the shared
folder and joined back to the lines.  Spark broadcasts that table when it is
under the broadcast threshold, without a shuffle of the lines, and otherwise
sort-merges with AQE splitting hot keys.  The latest-N snapshot is a
rank filter, which Spark plans as a partial group limit before the shuffle,
so at most N lines per ticker and map task cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import month_number, month_text, parse_day, year_text
from closingbell.functions.ids import LATEST_LABEL, snapshot_id
from closingbell.functions.text import fill_zero_text
from closingbell.schemas import BAR_COLUMNS, BAR_VALUES, SNAPSHOT_COLUMNS
from closingbell.session import per_key_table

PERIOD_LABELS = ["current_year", "prev_year", "current_month", "prev_month"]

# Every function below takes ``scope``: extra key columns (such as the run
# day of a replay) that are carried through and added to every per-ticker
# grouping, so one job can compute snapshots for many scopes at once.
Scope = Sequence[str]


def clean_prices(bars: DataFrame) -> DataFrame:
    """Keep ticker and the six bar columns; a NULL among them becomes "0".

    No line is dropped: repeats stay, empty or malformed text stays as it is.
    """
    return bars.select("ticker", *[fill_zero_text(c).alias(c) for c in BAR_COLUMNS])


def dated_lines(bars: DataFrame, scope: Scope = ()) -> DataFrame:
    """Lines whose DATE names a real day, bar values null-filled with "0".

    Adds ``day``, the parsed date.  Lines with an unreadable DATE are dropped
    here; :func:`closingbell.operators.quality.quarantined_bars` sets them aside.
    """
    return (
        bars.select(
            *scope,
            "ticker",
            "DATE",
            *[fill_zero_text(c).alias(c) for c in BAR_VALUES],
            parse_day("DATE").alias("day"),
        )
        .where(F.col("day").isNotNull())
    )


def latest_fetch_per_day(bars: DataFrame, scope: Scope = ()) -> DataFrame:
    """One line per (ticker, DATE): the latest load wins.

    Exact repeats count once; differing lines loaded at the same instant are
    settled by the smallest OPEN, HIGH, LOW, CLOSE, VOLUME as text, nulls
    first.  This is one aggregation over a struct whose first field is the
    negated load time, so Spark combines it map-side and a hot day costs no
    more than any other.  Only lines with a valid DATE are kept.
    """
    pick = F.min(
        F.struct(
            (-F.unix_micros("fetched_at")).alias("neg_fetched"),
            *[F.col(c) for c in BAR_VALUES],
        )
    ).alias("pick")
    return (
        bars.where(parse_day("DATE").isNotNull())
        .groupBy(*scope, "ticker", "DATE")
        .agg(pick)
        .select(
            *scope,
            "ticker",
            "DATE",
            *[F.col(f"pick.{c}").alias(c) for c in BAR_VALUES],
            F.timestamp_micros(-F.col("pick.neg_fetched")).alias("fetched_at"),
        )
    )


def anchor_periods(dated: DataFrame, scope: Scope = ()) -> DataFrame:
    """One row per ticker: its anchor day and the periods around it.

    ``anchor_day`` is the latest day; ``anchor_year`` / ``anchor_month`` are
    its year and month (month as year * 100 + month); ``prev_year`` /
    ``prev_month`` are the latest earlier year and month that hold a line
    (NULL when none), so gaps are skipped rather than assumed.  The sets of
    years and months held per ticker are bounded by the calendar span of the
    data, not by the number of lines.
    """
    agg = dated.groupBy(*scope, "ticker").agg(
        F.max("day").alias("anchor_day"),
        F.collect_set(F.year("day")).alias("years"),
        F.collect_set(month_number("day")).alias("months"),
        F.count(F.lit(1)).alias("bars"),
    )
    anchor_year = F.year("anchor_day")
    anchor_month = month_number("anchor_day")
    return agg.select(
        *scope,
        "ticker",
        "anchor_day",
        anchor_year.alias("anchor_year"),
        anchor_month.alias("anchor_month"),
        F.array_max(F.filter("years", lambda y: y < anchor_year)).alias("prev_year"),
        F.array_max(F.filter("months", lambda m: m < anchor_month)).alias("prev_month"),
        "bars",
    )


def anchor_period_report(dated: DataFrame) -> DataFrame:
    """Anchor periods as text: anchor_date, anchor_year (yyyy), anchor_month
    (yyyyMM), prev_year, prev_month and the number of dated lines."""
    p = anchor_periods(dated)
    return p.select(
        "ticker",
        F.date_format("anchor_day", "yyyy-MM-dd").alias("anchor_date"),
        year_text("anchor_year").alias("anchor_year"),
        month_text("anchor_month").alias("anchor_month"),
        year_text("prev_year").alias("prev_year"),
        month_text("prev_month").alias("prev_month"),
        F.col("bars").cast("bigint").alias("bars"),
    )


def _period_condition(label: str) -> Column:
    year = F.year("day")
    month = month_number("day")
    return {
        "current_year": year == F.col("anchor_year"),
        "prev_year": year == F.col("prev_year"),
        "current_month": month == F.col("anchor_month"),
        "prev_month": month == F.col("prev_month"),
    }[label]


def with_anchors(dated: DataFrame, scope: Scope = ()) -> DataFrame:
    periods = anchor_periods(dated, scope).select(
        *scope, "ticker", "anchor_year", "anchor_month", "prev_year", "prev_month"
    )
    return dated.join(per_key_table(periods), [*scope, "ticker"])


def period_snapshots(dated: DataFrame, labels: list[str] | None = None, scope: Scope = ()) -> DataFrame:
    """Lines labelled by the period snapshots they belong to.

    A line belongs to up to three of current_year, prev_year, current_month
    and prev_month and appears once per label; one pass over the lines builds
    all requested labels.  Returns the dated columns plus ``snapshot_type``.
    """
    labels = labels or PERIOD_LABELS
    joined = with_anchors(dated, scope)
    cols = [*scope, "ticker", "DATE", *BAR_VALUES]
    if len(labels) == 1:
        (label,) = labels
        return joined.where(_period_condition(label)).select(
            *cols, F.lit(label).alias("snapshot_type")
        )
    tags = F.array_compact(F.array(*[F.when(_period_condition(l), F.lit(l)) for l in labels]))
    return joined.select(*cols, F.explode(tags).alias("snapshot_type"))


def latest_lines(dated: DataFrame, n: int, label: str = LATEST_LABEL, scope: Scope = ()) -> DataFrame:
    """The first ``n`` lines of each ticker, newest day first, then OPEN, HIGH,
    LOW, CLOSE, VOLUME ascending as text; all lines when a ticker has fewer.

    Spark runs the rank filter as a partial group limit before the shuffle.
    """
    order = Window.partitionBy(*scope, "ticker").orderBy(F.col("day").desc(), *[F.col(c) for c in BAR_VALUES])
    return (
        dated.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= n)
        .select(*scope, "ticker", "DATE", *BAR_VALUES, F.lit(label).alias("snapshot_type"))
    )


def snapshot_rows(labelled: DataFrame, scope: Scope = ()) -> DataFrame:
    """Report columns of labelled lines: renamed bars, the label and the id."""
    return labelled.select(
        F.col("DATE").alias("asofDate"),
        F.col("OPEN").alias("open"),
        F.col("HIGH").alias("high"),
        F.col("LOW").alias("low"),
        F.col("CLOSE").alias("close"),
        F.col("VOLUME").alias("trade_volume"),
        "snapshot_type",
        "ticker",
        snapshot_id("ticker", "DATE", "snapshot_type").alias("_id"),
        *scope,
    ).select(*SNAPSHOT_COLUMNS, *scope)


def price_snapshots(dated: DataFrame, latest: int = 10, scope: Scope = ()) -> DataFrame:
    """All five snapshots of every ticker: a line appears once per snapshot."""
    periods = period_snapshots(dated, scope=scope)
    recent = latest_lines(dated, latest, scope=scope)
    return snapshot_rows(periods.unionByName(recent), scope)


def consolidated_snapshots(bars: DataFrame, latest: int = 10, scope: Scope = (), merged: bool = False) -> DataFrame:
    """Snapshots of the current bars: per (ticker, DATE) the latest load only,
    nulls in the bar values as "0", unreadable dates dropped.  ``merged`` says
    that ``bars`` hold one line per ticker and day already."""
    named = bars.where(F.col("ticker").isNotNull())
    # Written once: the anchors are a job of their own, and the snapshots read the same bars.
    current = per_key_table(named if merged else latest_fetch_per_day(named, scope))
    return price_snapshots(dated_lines(current, scope), latest, scope)


def duplicate_snapshot_ids(snapshots: DataFrame) -> DataFrame:
    """Snapshot ids that occur more than once, which a keyed store refuses."""
    return (
        snapshots.groupBy("_id")
        .agg(F.min("ticker").alias("ticker"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
