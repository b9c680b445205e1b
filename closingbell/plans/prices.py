"""Price jobs over the loaded bar lines (``daily_bars``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.operators import prices as P
from closingbell.operators import quality as Q
from closingbell.plans.sql_common import DATED_CURRENT, DATED_RAW, snapshot_sql, valid_day
from closingbell.sources import tables


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.daily_bars(spark, data_dir)


def price_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar line with a NULL bar value replaced by the text "0"."""
    return P.clean_prices(_bars(spark, data_dir))


def _period(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    dated = P.dated_lines(_bars(spark, data_dir))
    return P.snapshot_rows(P.period_snapshots(dated, [label]))


def price_current_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each ticker's anchor year (the year of its latest bar)."""
    return _period(spark, data_dir, "current_year")


def price_prev_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the latest earlier year that holds bars."""
    return _period(spark, data_dir, "prev_year")


def price_current_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each ticker's anchor month."""
    return _period(spark, data_dir, "current_month")


def price_prev_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the latest earlier month that holds bars, across year ends."""
    return _period(spark, data_dir, "prev_month")


def price_latest(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    dated = P.dated_lines(_bars(spark, data_dir))
    return P.snapshot_rows(P.latest_lines(dated, n))


def price_latest_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten latest lines of each ticker, labelled tmp."""
    return price_latest(spark, data_dir, 10)


def price_latest_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirty latest lines of each ticker, labelled tmp."""
    return price_latest(spark, data_dir, 30)


def price_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five snapshots of every ticker over every loaded line."""
    return P.price_snapshots(P.dated_lines(_bars(spark, data_dir)))


def ticker_anchor_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: anchor day, year and month, previous year and month with bars."""
    return P.anchor_period_report(P.dated_lines(_bars(spark, data_dir)))


def duplicate_snapshot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot ids built more than once from the raw lines."""
    return P.duplicate_snapshot_ids(price_snapshots(spark, data_dir))


def bar_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with an unreadable DATE, all columns as loaded."""
    return Q.quarantined_bars(_bars(spark, data_dir))


def bar_quality_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker counts of line problems."""
    return Q.bar_quality(_bars(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker days loaded in more than one version."""
    return Q.bar_revisions(_bars(spark, data_dir))


def late_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines loaded more than seven days after their trading day."""
    return Q.late_bars(_bars(spark, data_dir), days=7)


def consolidated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of the current bars (latest load per ticker day)."""
    return P.consolidated_snapshots(_bars(spark, data_dir))


# Reference SQL (DuckDB, over views named like the tables).
PRICE_CLEAN_SQL = """SELECT ticker, coalesce(DATE, '0') AS DATE, coalesce(OPEN, '0') AS OPEN,
  coalesce(HIGH, '0') AS HIGH, coalesce(LOW, '0') AS LOW, coalesce(CLOSE, '0') AS CLOSE,
  coalesce(VOLUME, '0') AS VOLUME FROM daily_bars"""
PRICE_CURRENT_YEAR_SQL = snapshot_sql(DATED_RAW, ["current_year"], None)
PRICE_PREV_YEAR_SQL = snapshot_sql(DATED_RAW, ["prev_year"], None)
PRICE_CURRENT_MONTH_SQL = snapshot_sql(DATED_RAW, ["current_month"], None)
PRICE_PREV_MONTH_SQL = snapshot_sql(DATED_RAW, ["prev_month"], None)
PRICE_LATEST_10_SQL = snapshot_sql(DATED_RAW, [], 10)
PRICE_LATEST_30_SQL = snapshot_sql(DATED_RAW, [], 30)
PRICE_SNAPSHOTS_SQL = snapshot_sql(DATED_RAW, None, 10)
CONSOLIDATED_SNAPSHOTS_SQL = snapshot_sql(DATED_CURRENT, None, 10)

TICKER_ANCHOR_PERIODS_SQL = f"""WITH {DATED_RAW},
anchors AS (SELECT ticker, max(day) AS anchor_day, count(*) AS bars FROM dated GROUP BY ticker)
SELECT a.ticker, strftime(a.anchor_day, '%Y-%m-%d') AS anchor_date, strftime(a.anchor_day, '%Y') AS anchor_year,
  strftime(a.anchor_day, '%Y%m') AS anchor_month,
  (SELECT max(strftime(x.day, '%Y')) FROM dated x WHERE x.ticker = a.ticker AND year(x.day) < year(a.anchor_day)) AS prev_year,
  (SELECT max(strftime(x.day, '%Y%m')) FROM dated x WHERE x.ticker = a.ticker
     AND strftime(x.day, '%Y%m') < strftime(a.anchor_day, '%Y%m')) AS prev_month,
  a.bars
FROM anchors a"""

DUPLICATE_SNAPSHOT_IDS_SQL = f"""SELECT _id, min(ticker) AS ticker, count(*) AS copies
FROM ({PRICE_SNAPSHOTS_SQL}) s GROUP BY _id HAVING count(*) > 1"""

BAR_QUARANTINE_SQL = f"SELECT * FROM daily_bars WHERE NOT coalesce({valid_day('DATE')}, false)"

BAR_QUALITY_BY_TICKER_SQL = f"""WITH per_ticker AS (
  SELECT ticker, count(*) AS lines,
    count(*) FILTER (WHERE NOT coalesce({valid_day('DATE')}, false)) AS bad_dates,
    count(*) FILTER (WHERE OPEN IS NULL OR HIGH IS NULL OR LOW IS NULL OR CLOSE IS NULL OR VOLUME IS NULL) AS null_values,
    count(*) FILTER (WHERE try_cast(trim(CLOSE) AS DOUBLE) = 0) AS zero_closes
  FROM daily_bars GROUP BY ticker),
distinct_lines AS (SELECT ticker, count(*) AS n FROM (SELECT DISTINCT * FROM daily_bars) GROUP BY ticker),
revised AS (SELECT ticker, count(*) AS revised_days FROM (
  SELECT ticker, DATE FROM (SELECT DISTINCT ticker, DATE, OPEN, HIGH, LOW, CLOSE, VOLUME FROM daily_bars WHERE DATE IS NOT NULL)
  GROUP BY ticker, DATE HAVING count(*) >= 2) GROUP BY ticker)
SELECT p.ticker, p.lines, p.bad_dates, p.null_values, p.zero_closes, p.lines - d.n AS repeated_lines,
  coalesce(r.revised_days, 0) AS revised_days
FROM per_ticker p JOIN distinct_lines d USING (ticker) LEFT JOIN revised r USING (ticker)"""

BAR_REVISIONS_SQL = """SELECT ticker, DATE, count(DISTINCT (OPEN, HIGH, LOW, CLOSE, VOLUME)) AS versions, count(*) AS lines,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM daily_bars WHERE DATE IS NOT NULL GROUP BY ticker, DATE
HAVING count(DISTINCT (OPEN, HIGH, LOW, CLOSE, VOLUME)) >= 2"""

LATE_BARS_SQL = f"""SELECT ticker, DATE, fetched_at,
  CAST(CAST(timezone('UTC', fetched_at) AS DATE) - CAST(try_strptime(DATE, '%Y-%m-%d') AS DATE) AS INTEGER) AS days_late
FROM daily_bars WHERE {valid_day('DATE')}
  AND CAST(timezone('UTC', fetched_at) AS DATE) - CAST(try_strptime(DATE, '%Y-%m-%d') AS DATE) > 7"""
