"""Jobs that write the stored price table and read it back.

Each call works in a fresh folder below the shared folder, so the returned
table reflects exactly the writes of that call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.functions.dates import parse_day
from closingbell.operators import prices as P
from closingbell.plans import daily
from closingbell.plans import inventory as inventory_jobs
from closingbell.plans import options as option_jobs
from closingbell.plans import trades as trade_jobs
from closingbell.plans.sql_common import DATED_CURRENT, dated_current_cte, parsed_day, snapshot_sql
from closingbell.session import run_dir
from closingbell.sinks import tables as sinks
from closingbell.sources import tables

# Tickers and cut-offs the packaged scenarios use.
REPORT_TICKER = "XQZ"
SECOND_TICKER = "QJV"
PARTIAL_BATCH_LAST_DAY = "2026-06-30"
INCREMENTAL_CUTOFF = "2026-07-01"
REPLAY_YEAR = 2026


def price_snapshot_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots of every ticker's current bars, stored per ticker."""
    store = run_dir(spark, "prices")
    daily.consolidate_prices(tables.daily_bars(spark, data_dir), store)
    return daily.read_prices(spark, store)


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the snapshot batch twice to an empty table: every row twice."""
    path = daily.price_path(run_dir(spark, "price_append"))
    batch = P.consolidated_snapshots(tables.daily_bars(spark, data_dir))
    sinks.append(batch, path, key_col=daily.PRICE_KEY, key_expr="ticker")
    sinks.append(batch, path, key_col=daily.PRICE_KEY, key_expr="ticker")
    return sinks.read_stored(spark, path, batch.schema, key_col=daily.PRICE_KEY)


def sink_delete_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all snapshots, then delete one ticker's rows in place."""
    store = run_dir(spark, "price_delete")
    daily.consolidate_prices(tables.daily_bars(spark, data_dir), store)
    sinks.delete_key(spark, daily.price_path(store), daily.PRICE_KEY, REPORT_TICKER)
    return daily.read_prices(spark, store)


def sink_replace_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all snapshots, then replace two refreshed tickers: one with the
    snapshots of its lines up to mid-year, the other with an empty batch."""
    store = run_dir(spark, "price_replace")
    bars = tables.daily_bars(spark, data_dir)
    daily.consolidate_prices(bars, store)
    day = parse_day("DATE")
    partial = bars.where((F.col("ticker") == REPORT_TICKER) & (day <= F.lit(PARTIAL_BATCH_LAST_DAY).cast("date")))
    batch = P.consolidated_snapshots(partial)
    sinks.replace_keys(
        batch, daily.price_path(store), daily.PRICE_KEY, [REPORT_TICKER, SECOND_TICKER], key_expr="ticker"
    )
    return daily.read_prices(spark, store)


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job over every listed ticker with prices; stored snapshots."""
    store = run_dir(spark, "daily")
    daily.daily_run(spark, data_dir, store)
    return daily.read_prices(spark, store)


def daily_run_single_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job for one named ticker, listed or not."""
    store = run_dir(spark, "daily_one")
    daily.daily_run(spark, data_dir, store, ticker=REPORT_TICKER)
    return daily.read_prices(spark, store)


def daily_run_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job with the inventory flag on: the stored inventory it
    leaves (cleaned companies with their supported text)."""
    store = run_dir(spark, "daily_inventory")
    daily.daily_run(spark, data_dir, store, update_inventory=True)
    return sinks.read_stored(spark, f"{store}/inventory", schemas.INVENTORY)


def daily_run_single_ticker_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job for one named ticker with the option flag on: only that
    directory's live contracts are stored."""
    store = run_dir(spark, "daily_one_options")
    daily.daily_run(spark, data_dir, store, ticker=REPORT_TICKER, update_options=True, as_of=option_jobs.REPORT_AS_OF)
    return option_jobs.read_contracts(spark, f"{store}/option_contracts")


def daily_run_single_ticker_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job for one named ticker with the trade flag on: that
    ticker's trades, rated after pairing with their clients' holdings."""
    store = run_dir(spark, "daily_one_trades")
    daily.daily_run(spark, data_dir, store, ticker=REPORT_TICKER, update_trades=True)
    return sinks.read_stored(spark, f"{store}/trade_ratings", schemas.TRADE_RATINGS, key_col=daily.PRICE_KEY)


def snapshot_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two incremental runs, the first over the lines loaded before the
    cut-off, the second over all; the table equals a full rebuild."""
    store = run_dir(spark, "incremental")
    bars = tables.daily_bars(spark, data_dir)
    cutoff = F.lit(daily.utc_micros(INCREMENTAL_CUTOFF))
    daily.refresh_since_last_run(bars.where(F.unix_micros("fetched_at") < cutoff), store)
    daily.refresh_since_last_run(bars, store)
    return daily.read_prices(spark, store)


def daily_replay_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots as they stood at each month end of the replay year."""
    return daily.replay_month_ends(tables.daily_bars(spark, data_dir), daily.month_ends(REPLAY_YEAR))


CONSOLIDATED_SNAPSHOTS_SQL = snapshot_sql(DATED_CURRENT, None, 10)
PRICE_SNAPSHOT_CONSOLIDATION_SQL = CONSOLIDATED_SNAPSHOTS_SQL
SINK_APPEND_SQL = f"SELECT * FROM ({CONSOLIDATED_SNAPSHOTS_SQL}) s, (VALUES (1), (2)) AS twice(copy)".replace(
    "SELECT * FROM", "SELECT s.* FROM", 1
)
SINK_DELETE_TICKER_SQL = f"SELECT * FROM ({CONSOLIDATED_SNAPSHOTS_SQL}) s WHERE ticker <> '{REPORT_TICKER}'"
DAILY_RUN_SQL = f"""SELECT * FROM ({CONSOLIDATED_SNAPSHOTS_SQL}) s
WHERE ticker IN (SELECT name FROM ticker_list WHERE name IS NOT NULL)"""
DAILY_RUN_SINGLE_TICKER_SQL = f"SELECT * FROM ({CONSOLIDATED_SNAPSHOTS_SQL}) s WHERE ticker = '{REPORT_TICKER}'"
SNAPSHOT_INCREMENTAL_REFRESH_SQL = CONSOLIDATED_SNAPSHOTS_SQL
DAILY_RUN_INVENTORY_SQL = inventory_jobs.INVENTORY_CONSOLIDATION_SQL
DAILY_RUN_SINGLE_TICKER_OPTIONS_SQL = option_jobs.live_contracts_sql(option_jobs.REPORT_AS_OF, REPORT_TICKER)
DAILY_RUN_SINGLE_TICKER_TRADES_SQL = trade_jobs.TRADE_RATING_SINGLE_TICKER_SQL

_PARTIAL_SOURCE = f"""(SELECT * FROM daily_bars WHERE ticker = '{REPORT_TICKER}'
  AND {parsed_day('DATE')} <= DATE '{PARTIAL_BATCH_LAST_DAY}') partial_bars"""
SINK_REPLACE_TICKER_SQL = f"""SELECT * FROM ({CONSOLIDATED_SNAPSHOTS_SQL}) s
WHERE ticker NOT IN ('{REPORT_TICKER}', '{SECOND_TICKER}')
UNION ALL
SELECT * FROM ({snapshot_sql(dated_current_cte(_PARTIAL_SOURCE), None, 10)}) p"""


def _replay_branch(day: str) -> str:
    source = f"""(SELECT * FROM daily_bars
  WHERE fetched_at < CAST(DATE '{day}' + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC') visible_bars"""
    return f"SELECT *, '{day}' AS run_date FROM ({snapshot_sql(dated_current_cte(source), None, 10)}) r"


DAILY_REPLAY_SNAPSHOTS_SQL = "\nUNION ALL\n".join(
    _replay_branch(d.isoformat()) for d in daily.month_ends(REPLAY_YEAR)
)
