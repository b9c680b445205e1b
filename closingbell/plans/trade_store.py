"""Incremental trade ratings.

The ratings are stored by the day on which their trades arrived (UTC).  Each
run rates the trades from the last consumed day on and replaces those days,
because later trades can share the last consumed arrival time.  That time is
recorded after the ratings are written: a run that was stopped, or is
repeated, replaces the same days and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators import trades as T
from closingbell.plans import daily
from closingbell.plans.trades import RATED, REPORT_TICKER, TRADE_RATINGS_DISTINCT_SQL
from closingbell.session import run_dir
from closingbell.sinks import tables as sinks
from closingbell.sources import tables

DAY_COLUMN = "arrival_day"  # days since 1970-01-01
STATE_SCHEMA = "consumed_until timestamp"
# Arrival cut-offs of the packaged three-run scenario (UTC).
RUN_CUTOFFS = ["2026-01-01", "2026-07-01", None]
# What had arrived before one ticker is rated anew.
REPLACE_CUTOFF = "2026-07-01"


def ratings_path(store: str) -> str:
    return f"{store.rstrip('/')}/trade_ratings_by_arrival"


def state_path(store: str) -> str:
    return f"{store.rstrip('/')}/state/trades_consumed"


def arrival_day(received_at: Column) -> Column:
    return F.floor(F.unix_seconds(received_at) / 86400)


def rate_new_trades(trades: DataFrame, bars: DataFrame, store: str) -> None:
    """Rate the trades that arrived since the last run.

    ``trades`` holds all trades received so far, or at least those of the
    last consumed day and later, whose ratings are replaced.  Trades without
    an arrival time are rated in every run."""
    spark = trades.sparkSession
    last = None
    if sinks.table_exists(spark, state_path(store)):
        last = spark.read.schema(STATE_SCHEMA).parquet(state_path(store)).agg(arrival_day(F.max("consumed_until"))).first()[0]
    batch = trades.withColumn(DAY_COLUMN, arrival_day(F.col("received_at")))
    if last is not None:
        batch = batch.where(F.col(DAY_COLUMN).isNull() | (F.col(DAY_COLUMN) >= last))
    rated = T.rate_trades(batch, bars, keep=[DAY_COLUMN])
    (
        rated.hint("rebalance", DAY_COLUMN)
        .write.partitionBy(DAY_COLUMN)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(ratings_path(store))
    )
    consumed = batch.agg(F.max("received_at").alias("consumed_until"))
    if consumed.first()[0] is not None:
        sinks.replace_all(consumed, state_path(store))


def read_ratings(spark: SparkSession, store: str) -> DataFrame:
    return sinks.read_stored(spark, ratings_path(store), schemas.TRADE_RATINGS, key_col=DAY_COLUMN)


def trade_rating_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three daily runs over the trades received by each cut-off; the stored
    table equals one rating of all trades."""
    store = run_dir(spark, "ratings")
    trades = tables.trades(spark, data_dir)
    bars = tables.daily_bars(spark, data_dir)
    for cutoff in RUN_CUTOFFS:
        arrived = trades
        if cutoff is not None:
            arrived = trades.where(F.unix_micros("received_at") < F.lit(daily.utc_micros(cutoff)))
        rate_new_trades(arrived, bars, store)
    return read_ratings(spark, store)


def store_ratings(trades: DataFrame, holdings: DataFrame, bars: DataFrame, path: str) -> None:
    """Rate trades after pairing them with their clients' holdings, and
    replace the stored ratings of their tickers.  Other tickers keep theirs,
    so a batch without trades clears nothing."""
    rated = T.rate_trades_with_holdings(trades, holdings, bars, keep=["ticker"])
    tickers = trades.select("ticker").distinct()
    # Each trade has at least one rating, so no ticker of the batch is cleared.
    sinks.replace_keys(rated, path, daily.PRICE_KEY, tickers, key_expr="ticker", unique=None, exact=True)


def trade_rating_replace_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate the trades received by mid-2026, then all trades of one ticker."""
    path = f"{run_dir(spark, 'ratings_by_ticker')}/trade_ratings"
    trades, holdings, bars = (read(spark, data_dir) for read in (tables.trades, tables.holdings, tables.daily_bars))
    store_ratings(trades.where(F.unix_micros("received_at") < F.lit(daily.utc_micros(REPLACE_CUTOFF))), holdings, bars, path)
    one = F.col("ticker") == REPORT_TICKER
    store_ratings(trades.where(one), holdings, bars.where(one), path)
    return sinks.read_stored(spark, path, schemas.TRADE_RATINGS, key_col=daily.PRICE_KEY)


TRADE_RATING_INCREMENTAL_SQL = TRADE_RATINGS_DISTINCT_SQL
TRADE_RATING_REPLACE_TICKER_SQL = f"""SELECT r.analysis, r.CLOSE, r.OPEN, r._id, r.ask_price, r.book_value, r.client_id
FROM ({RATED}) r LEFT JOIN holdings h ON h.client = r.client_id
WHERE coalesce(r.trade_ticker = '{REPORT_TICKER}', false) OR r.received_at < TIMESTAMPTZ '{REPLACE_CUTOFF} 00:00:00+00'"""
