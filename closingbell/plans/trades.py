"""Client trade and holdings jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell.functions.rating import FILLED_LABELS, OPEN_LABELS
from closingbell.operators import trades as T
from closingbell.plans.sql_common import valid_day
from closingbell.sources import tables

# The ticker the per-ticker packaged queries report on.
REPORT_TICKER = "XQZ"
# Name under which the holdings are shared with the rating job.
HOLDINGS_VIEW = "client_detail"


def _t(spark: SparkSession, d: str) -> DataFrame:
    return tables.trades(spark, d)


def _h(spark: SparkSession, d: str) -> DataFrame:
    return tables.holdings(spark, d)


def _b(spark: SparkSession, d: str) -> DataFrame:
    return tables.daily_bars(spark, d)


def trades_with_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trades_with_clients(_t(spark, data_dir), _h(spark, data_dir))


def trades_for_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trades_for_ticker(_t(spark, data_dir), _h(spark, data_dir), REPORT_TICKER)


def trades_fulfilled_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.fulfilled_buys(_t(spark, data_dir))


def trades_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trades_with_prices(_t(spark, data_dir), _b(spark, data_dir))


def trade_ratings_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade rated once per matching price line, without holdings."""
    return T.rate_trades(_t(spark, data_dir), _b(spark, data_dir))


def trade_rating_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade rated after pairing with its client's holdings."""
    return T.rate_trades_with_holdings(_t(spark, data_dir), _h(spark, data_dir), _b(spark, data_dir))


def trade_rating_single_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ticker's trades rated as the per-ticker job does."""
    trades = _t(spark, data_dir).where("ticker = '" + REPORT_TICKER + "'")
    bars = _b(spark, data_dir).where("ticker = '" + REPORT_TICKER + "'")
    return T.rate_trades_with_holdings(trades, _h(spark, data_dir), bars)


def rating_counts_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.rating_counts(trade_ratings_distinct(spark, data_dir), "client_id")


def rating_counts_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = T.rate_trades(_t(spark, data_dir), _b(spark, data_dir), keep=["ticker"])
    return T.rating_counts(rated, "ticker").select("ticker", "analysis", "trades")


def trades_without_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trades_without_bar(_t(spark, data_dir), _b(spark, data_dir))


def trades_unknown_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.trades_unknown_clients(_t(spark, data_dir), _h(spark, data_dir))


def holdings_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.holdings_unpriced(_h(spark, data_dir), _b(spark, data_dir))


def holdings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.latest_holdings(_h(spark, data_dir))


def client_holdings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdings export unchanged, shared as the named table client_detail."""
    _h(spark, data_dir).createOrReplaceTempView(HOLDINGS_VIEW)
    return spark.table(HOLDINGS_VIEW)


def duplicate_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.duplicate_trade_ids(_t(spark, data_dir))


def trade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.quarantined_trades(_t(spark, data_dir))


def heavy_hitter_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.heavy_hitter_clients(_t(spark, data_dir))


def approx_distinct_clients_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.approx_distinct_clients(_t(spark, data_dir))


_TRADE_COLS = "t._id, t.client_id, t.ticker, t.trans_type, t.fullfilled, t.book_value, t.ask_price, t.trans_volume, t.trans_date, t.fullfilled_date, t.received_at"
_HOLDING_COLS = "h.asofdate, h.ticker AS holding_ticker, h.company_name, h.volume, h.client, h.value_usd, h.acc_type"


def _label_sql(labels: tuple[str, str, str]) -> str:
    neg = "starts_with(trim(b.CLOSE), '-')"
    return f"""CASE WHEN isnan(a) OR isnan(c) THEN 'N/A'
      WHEN c = 0 THEN CASE WHEN (a > 0 AND NOT {neg}) OR (a < 0 AND {neg}) THEN '{labels[2]}' ELSE 'N/A' END
      WHEN isnan(a / c) THEN 'N/A'
      WHEN a / c > 0.9 AND a / c < 1 THEN '{labels[0]}'
      WHEN a / c > 0.7 AND a / c <= 0.9 THEN '{labels[1]}'
      WHEN a / c > 1 THEN '{labels[2]}' ELSE 'N/A' END"""


RATED = f"""SELECT CASE WHEN a IS NULL OR c IS NULL THEN NULL
    WHEN t.fullfilled = 'true' THEN {_label_sql(FILLED_LABELS)}
    WHEN t.fullfilled = 'false' THEN {_label_sql(OPEN_LABELS)} END AS analysis,
  b.CLOSE, b.OPEN, t._id, t.ask_price, t.book_value, t.client_id, t.ticker AS trade_ticker, t.received_at
FROM trades t LEFT JOIN daily_bars b ON b.ticker = t.ticker AND b.DATE = t.trans_date,
LATERAL (SELECT try_cast(trim(CASE WHEN t.fullfilled = 'true' THEN t.book_value
                                   WHEN t.fullfilled = 'false' THEN t.ask_price END) AS DOUBLE) AS a,
                try_cast(trim(b.CLOSE) AS DOUBLE) AS c) n"""

TRADE_RATINGS_DISTINCT_SQL = f"SELECT analysis, CLOSE, OPEN, _id, ask_price, book_value, client_id FROM ({RATED}) r"

TRADE_RATING_CONSOLIDATION_SQL = f"""SELECT r.analysis, r.CLOSE, r.OPEN, r._id, r.ask_price, r.book_value, r.client_id
FROM ({RATED}) r LEFT JOIN holdings h ON h.client = r.client_id"""

TRADE_RATING_SINGLE_TICKER_SQL = f"""SELECT r.analysis, r.CLOSE, r.OPEN, r._id, r.ask_price, r.book_value, r.client_id
FROM ({RATED}) r LEFT JOIN holdings h ON h.client = r.client_id WHERE r.trade_ticker = '{REPORT_TICKER}'"""

RATING_COUNTS_BY_CLIENT_SQL = f"SELECT client_id, analysis, count(*) AS trades FROM ({RATED}) r GROUP BY ALL"
RATING_COUNTS_BY_TICKER_SQL = f"SELECT trade_ticker AS ticker, analysis, count(*) AS trades FROM ({RATED}) r GROUP BY ALL"

TRADES_WITH_CLIENTS_SQL = f"SELECT {_TRADE_COLS}, {_HOLDING_COLS} FROM trades t LEFT JOIN holdings h ON t.client_id = h.client"
TRADES_FOR_TICKER_SQL = f"{TRADES_WITH_CLIENTS_SQL} WHERE t.ticker = '{REPORT_TICKER}'"
TRADES_FULFILLED_BUYS_SQL = "SELECT * FROM trades WHERE trans_type = 'buy' AND fullfilled = 'true'"
TRADES_WITH_PRICES_SQL = f"""SELECT {_TRADE_COLS}, b.DATE, b.OPEN, b.HIGH, b.LOW, b.CLOSE, b.VOLUME
FROM trades t LEFT JOIN daily_bars b ON b.ticker = t.ticker AND b.DATE = t.trans_date"""
TRADES_WITHOUT_BAR_SQL = """SELECT _id, ticker, trans_date, received_at FROM trades t
WHERE NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.ticker = t.ticker AND b.DATE = t.trans_date)"""
TRADES_UNKNOWN_CLIENTS_SQL = """SELECT _id, client_id, ticker, received_at FROM trades t
WHERE client_id IS NULL OR NOT EXISTS (SELECT 1 FROM holdings h WHERE h.client = t.client_id)"""
HOLDINGS_UNPRICED_SQL = """SELECT asofdate, client, ticker FROM holdings h
WHERE ticker IS NULL OR NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.ticker = h.ticker)"""
HOLDINGS_LATEST_SQL = f"""SELECT DISTINCT h.* FROM holdings h
WHERE h.client IS NOT NULL AND {valid_day('h.asofdate')}
  AND h.asofdate = (SELECT max(x.asofdate) FROM holdings x WHERE x.client = h.client AND {valid_day('x.asofdate')})"""
CLIENT_HOLDINGS_LOAD_SQL = "SELECT * FROM holdings"
DUPLICATE_TRADE_IDS_SQL = """SELECT _id, count(*) AS copies,
  count(DISTINCT (client_id, ticker, trans_type, fullfilled, book_value, ask_price, trans_volume, trans_date, fullfilled_date, received_at)) AS versions,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM trades GROUP BY _id HAVING count(*) >= 2"""
TRADE_QUARANTINE_SQL = f"""SELECT * FROM (SELECT t.*, CASE
    WHEN fullfilled IS NULL OR fullfilled NOT IN ('true', 'false') THEN 'flag'
    WHEN trans_type IS NULL OR trans_type NOT IN ('buy', 'sell') THEN 'type'
    WHEN NOT coalesce({valid_day('trans_date')}, false) THEN 'date'
    WHEN try_cast(trim(CASE WHEN fullfilled = 'true' THEN book_value ELSE ask_price END) AS DOUBLE) IS NULL THEN 'amount'
    WHEN client_id IS NULL THEN 'client' END AS reason FROM trades t) q WHERE reason IS NOT NULL"""
HEAVY_HITTER_CLIENTS_SQL = """SELECT client_id, CAST(count(*) AS DOUBLE) AS trades, count(*) / (SELECT count(*) FROM trades) AS share
FROM trades WHERE client_id IS NOT NULL GROUP BY client_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM trades)"""
