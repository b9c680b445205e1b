"""What client holdings are worth at the closes of the bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import parse_day
from closingbell.functions.text import fill_na_text, plain_number
from closingbell.operators import prices as P
from closingbell.operators import trades as T
from closingbell.operators.asof import last_known
from closingbell.plans.sql_common import CURRENT_BARS, valid_day
from closingbell.plans.trades import HOLDINGS_LATEST_SQL
from closingbell.session import per_key_table, run_dir
from closingbell.sinks import tables as sinks
from closingbell.sources import tables


def value_holdings(holdings: DataFrame, bars: DataFrame) -> DataFrame:
    """Every holding with its ticker's last close on or before its export date.

    Adds ``price_date, close, market_value``; the last is the volume times the
    close.  ``bars`` has one line per ticker and day; only closes above zero
    count.  All three are NULL without such a close or with an unreadable
    export date; only the value is NULL if the volume is no plain number.
    Holdings share few export dates, so the closes are looked up once for each
    ticker and date, and holdings are joined to that table.
    """
    closes = bars.where(plain_number("CLOSE") > 0)
    known = closes.select(F.col("ticker").alias("key"), parse_day("DATE").alias("day"), F.struct("DATE", "CLOSE").alias("value"))
    day = parse_day("asofdate")
    found = per_key_table(last_known(holdings.select(F.col("ticker").alias("key"), day.alias("day")), known))
    priced = holdings.join(found, (holdings["ticker"] == found["key"]) & (day == found["day"]), "left")
    return priced.select(
        "asofdate", "client", "ticker", "volume", "value_usd",
        F.col("value.DATE").alias("price_date"), F.col("value.CLOSE").alias("close"),
        (plain_number("volume") * plain_number("value.CLOSE")).alias("market_value"),
    )


def holdings_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All holdings valued at the current bars."""
    return value_holdings(tables.holdings(spark, data_dir), P.latest_fetch_per_day(tables.daily_bars(spark, data_dir)))


def invested_by_company(holdings: DataFrame, companies: DataFrame) -> DataFrame:
    """Per ticker the number of clients that hold it in their latest export,
    with the shares and the stated value they hold.

    Texts that are no plain number add nothing.  ``company_name`` is the
    smallest name of the ticker's companies, or "N/A"."""
    held = T.latest_holdings(holdings).where("ticker is not null").groupBy("ticker").agg(
        F.count_distinct("client").alias("clients"), F.sum(plain_number("volume")).alias("shares"), F.sum(plain_number("value_usd")).alias("value_usd")
    )
    names = companies.groupBy(F.col("TICKER").alias("ticker")).agg(F.min("NAME").alias("company_name"))
    return held.join(names, "ticker", "left").select("ticker", fill_na_text("company_name").alias("company_name"), "clients", "shares", "value_usd")


def company_investment_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What clients have invested in each company, as a fully replaced table."""
    path = f"{run_dir(spark, 'investments')}/company_investments"
    invested = invested_by_company(tables.holdings(spark, data_dir), tables.companies(spark, data_dir))
    sinks.replace_all(invested, path)
    return sinks.read_stored(spark, path, invested.schema)


_NUMBER = r"CASE WHEN regexp_full_match({c}, ' *-?([0-9]+[.]?[0-9]*|[.][0-9]+) *') THEN CAST(trim({c}) AS DOUBLE) END"

HOLDINGS_VALUATION_SQL = f"""WITH {CURRENT_BARS},
closes AS (SELECT ticker, DATE, CLOSE FROM current_bars WHERE {_NUMBER.format(c='CLOSE')} > 0),
latest AS (SELECT h.ticker, h.asofdate, max(c.DATE) AS price_date
  FROM (SELECT DISTINCT ticker, asofdate FROM holdings WHERE {valid_day('asofdate')}) h
  JOIN closes c ON c.ticker = h.ticker AND c.DATE <= h.asofdate GROUP BY ALL)
SELECT h.asofdate, h.client, h.ticker, h.volume, h.value_usd, c.DATE AS price_date, c.CLOSE AS close,
  {_NUMBER.format(c='h.volume')} * {_NUMBER.format(c='c.CLOSE')} AS market_value
FROM holdings h LEFT JOIN latest l ON l.ticker = h.ticker AND l.asofdate = h.asofdate
LEFT JOIN closes c ON c.ticker = l.ticker AND c.DATE = l.price_date"""

COMPANY_INVESTMENT_CONSOLIDATION_SQL = f"""SELECT ticker,
  coalesce((SELECT min(NAME) FROM companies c WHERE c.TICKER = h.ticker), 'N/A') AS company_name,
  count(DISTINCT client) AS clients, sum({_NUMBER.format(c='volume')}) AS shares, sum({_NUMBER.format(c='value_usd')}) AS value_usd
FROM ({HOLDINGS_LATEST_SQL}) h WHERE ticker IS NOT NULL GROUP BY ticker"""
