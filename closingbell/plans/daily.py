"""The daily consolidation: stored price snapshots, refreshed per ticker.

Stored layout below a store folder:
  price/            price snapshots, partitioned by ``ticker_key``
  price_quarantine/ lines whose DATE could not be read, per ticker
  skipped/          listed tickers without price lines (last run)
  inventory/        company inventory with supported flags (when flagged)
  option_contracts/ live contracts per directory ticker (when flagged)
  trade_ratings/    rated trades per ticker (when flagged)
  state/            what incremental runs have consumed

Inputs come from the loaded tables of a data folder (:func:`table_inputs`)
or straight from a download folder (:func:`download_inputs`).  Every job is
set-based: the number of Spark jobs does not grow with the number of
tickers, and no data row passes through the driver.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.functions.dates import parse_day
from closingbell.schemas import BAR_VALUES
from closingbell.operators import inventory as I
from closingbell.operators import prices as P
from closingbell.operators import quality as Q
from closingbell.operators import trades as T
from closingbell.plans import options as option_jobs
from closingbell.plans import views
from closingbell.session import per_key_table
from closingbell.sinks import tables as sinks
from closingbell.sources import files as FL
from closingbell.sources import folders
from closingbell.sources import tables

PRICE_KEY = "ticker_key"


@dataclass
class RunReport:
    """What a run refreshed, cleared and set aside."""

    quarantined_lines: int = 0
    cleared_tickers: list[str] = field(default_factory=list)
    jobs: list[str] = field(default_factory=list)
    # Jobs left out because their export was missing or empty.
    skipped_jobs: list[str] = field(default_factory=list)


def price_path(store: str) -> str:
    return f"{store.rstrip('/')}/price"


def read_prices(spark: SparkSession, store: str) -> DataFrame:
    """The stored price snapshots."""
    return sinks.read_stored(spark, price_path(store), schemas.PRICE_SNAPSHOTS, key_col=PRICE_KEY)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Stored lines whose DATE could not be read."""
    return sinks.read_stored(spark, f"{store.rstrip('/')}/price_quarantine", schemas.DAILY_BARS, key_col=PRICE_KEY)


def consolidate_prices(
    bars: DataFrame, store: str, refreshed: DataFrame | None = None, latest: int = 10
) -> RunReport:
    """Build the five snapshots of the tickers in ``bars`` and replace each
    refreshed ticker's stored rows.

    ``refreshed`` defaults to the tickers of ``bars`` (the input lines, so a
    ticker whose lines no longer yield any snapshot is cleared).  A batch
    with a repeated ``_id`` is refused before anything is written.
    Lines with an unreadable DATE are written to ``price_quarantine`` and
    counted.
    """
    report = RunReport()
    batch = P.consolidated_snapshots(bars, latest)
    if refreshed is None:
        refreshed = bars.select("ticker").distinct()
    report.cleared_tickers = sinks.replace_keys(
        batch, price_path(store), PRICE_KEY, refreshed, key_expr="ticker", unique="_id"
    )
    quarantine = Q.quarantined_bars(bars)
    sinks.replace_keys(quarantine, f"{store.rstrip('/')}/price_quarantine", PRICE_KEY, refreshed, key_expr="ticker", unique=None)
    report.quarantined_lines = quarantine.count()
    report.jobs.append("prices")
    return report


@dataclass
class DailyInputs:
    """What the daily job reads, whatever it was loaded from."""

    bars: DataFrame
    listed: DataFrame
    companies: DataFrame
    listings: DataFrame
    trades: DataFrame
    holdings: DataFrame
    # Directories whose options file was read, header-only files included;
    # None means the directories that have listing lines.
    option_dirs: DataFrame | None = None


def table_inputs(spark: SparkSession, data_dir: str) -> DailyInputs:
    """Inputs from the loaded tables of one data folder."""
    return DailyInputs(
        bars=tables.daily_bars(spark, data_dir),
        listed=tables.ticker_list(spark, data_dir),
        companies=tables.companies(spark, data_dir),
        listings=tables.option_listings(spark, data_dir),
        trades=tables.trades(spark, data_dir),
        holdings=tables.holdings(spark, data_dir),
    )


def download_inputs(spark: SparkSession, home: str, clients_dir: str | None = None) -> DailyInputs:
    """Inputs straight from a download folder (see
    :mod:`closingbell.sources.folders`): the per-ticker files are parsed by
    header name, the inventory and list read as CSV, and the client exports
    (``holdings.json``, ``trades.json`` below ``clients_dir``, default
    ``home``) as JSON lines; trades take no arrival time."""
    downloads = folders.read_downloads(spark, home)
    clients = (clients_dir or home).rstrip("/")
    trades = folders.read_trade_export(spark, f"{clients}/trades.json")
    return DailyInputs(
        bars=FL.parse_price_files(downloads).drop("file_id"),
        listed=folders.read_ticker_list(spark, home),
        companies=folders.read_companies(spark, home),
        listings=FL.parse_option_files(downloads).drop("file_id"),
        trades=trades.withColumn("received_at", F.lit(None).cast("timestamp")),
        holdings=folders.read_holdings(spark, f"{clients}/holdings.json"),
        option_dirs=FL.refreshed_option_dirs(downloads),
    )


def daily_run(
    spark: SparkSession,
    data_dir: str | DailyInputs,
    store: str,
    ticker: str | None = None,
    update_inventory: bool = False,
    update_options: bool = False,
    update_trades: bool = False,
    as_of: str | dt.date | None = None,
) -> RunReport:
    """The daily job, over the tables of ``data_dir`` or given inputs.

    Without ``ticker``: every listed name (whatever its supported flag) that
    has price lines is refreshed in one set-based run; listed names without
    prices are written to ``skipped``; stored rows of unlisted tickers stay
    untouched.  With ``ticker``: only that ticker, listed or not.  The
    inventory, option and trade jobs run only when flagged, in both modes.
    """
    inputs = data_dir if isinstance(data_dir, DailyInputs) else table_inputs(spark, data_dir)
    bars = inputs.bars
    listed = inputs.listed
    if ticker is None:
        refreshed = per_key_table(I.tickers_with_prices(listed, bars))
        sinks.replace_all(I.tickers_skipped(listed, bars), f"{store}/skipped")
    else:
        refreshed = spark.createDataFrame([(ticker,)], "ticker string").join(
            bars.select("ticker").distinct(), "ticker", "left_semi"
        )
    # The refreshed tickers are stored, so that each step reads them instead of
    # deriving them anew, and Spark can split a ticker with very many lines.
    chosen = bars.join(refreshed, "ticker", "left_semi")
    report = consolidate_prices(chosen, store, refreshed)
    if update_inventory and update_options:
        # Both jobs read the inventory: share one cached copy for this run.
        view = f"closingbell_companies_{uuid.uuid4().hex}"
        companies = views.shared_view(spark, view, lambda: inputs.companies)
    else:
        view, companies = None, inputs.companies
    try:
        _dimension_jobs(spark, inputs, companies, store, report, ticker,
                        update_inventory, update_options, update_trades, as_of)
    finally:
        if view:
            views.release_view(spark, view)
    return report


def _dimension_jobs(spark, inputs, companies, store, report, ticker,
                    update_inventory, update_options, update_trades, as_of) -> None:
    bars, listed = inputs.bars, inputs.listed
    if update_inventory and companies.isEmpty():
        report.skipped_jobs.append("inventory")
    elif update_inventory:
        sinks.replace_all(I.inventory_supported(companies, listed), f"{store}/inventory")
        report.jobs.append("inventory")
    if update_options:
        listings = inputs.listings
        dirs = inputs.option_dirs
        if ticker is not None:
            listings = listings.where(F.col("dir_ticker") == ticker)
            dirs = None if dirs is None else dirs.where(F.col("dir_ticker") == ticker)
        option_jobs.store_contracts(listings, companies, f"{store}/option_contracts", as_of, dirs)
        report.jobs.append("options")
    if update_trades and inputs.trades.isEmpty():
        report.skipped_jobs.append("trades")
    elif update_trades:
        trades = inputs.trades
        if ticker is not None:
            trades = trades.where(F.col("ticker") == ticker)
        rated = T.rate_trades_with_holdings(trades, inputs.holdings, bars, keep=["ticker"])
        rated_tickers = trades.select("ticker").distinct()
        sinks.replace_keys(rated, f"{store}/trade_ratings", PRICE_KEY, rated_tickers, key_expr="ticker", unique=None)
        report.jobs.append("trades")


def refresh_since_last_run(bars: DataFrame, store: str, latest: int = 10) -> RunReport:
    """Incremental refresh: recompute only tickers with lines loaded at or
    after the last consumed load time (later lines can share that time), from all of their lines, and record the new
    load time.  Untouched tickers are not rewritten.  Rerunning after a stop
    recomputes the same tickers, so the stored table ends the same."""
    spark = bars.sparkSession
    state_path = f"{store.rstrip('/')}/state/price_consumed"
    state_schema = "consumed_until timestamp"
    last = None
    if sinks.table_exists(spark, state_path):
        last = spark.read.schema(state_schema).parquet(state_path).agg(F.max("consumed_until")).first()[0]
    new_lines = bars if last is None else bars.where(F.col("fetched_at") >= F.lit(last))
    touched = new_lines.select("ticker").distinct()
    report = consolidate_prices(bars.join(touched, "ticker", "left_semi"), store, touched, latest)
    consumed = bars.agg(F.max("fetched_at").alias("consumed_until"))
    sinks.replace_all(consumed, state_path)
    return report


def replay_month_ends(bars: DataFrame, run_dates: list[dt.date], latest: int = 10) -> DataFrame:
    """Snapshots as they stood at each run day, from the lines loaded by the
    end of that day (UTC), all run days in one job.

    The lines are shuffled once, by ticker and day.  Per load time of a
    ticker day one line stands for it (smallest bar values, nulls first),
    and a range window finds the next later load time.  That version is the
    ticker day's current line at every run day whose cut-off lies after its
    load and not after the next load, so it is tagged with exactly those
    run days (a filter over a short literal list, no join) and ``run_date``
    becomes one more key of every per-ticker step.  Copies are made only
    for the run days a version is current at, never before the shuffle.
    """
    days = sorted(run_dates)
    pairs = F.array(
        *[
            F.struct(F.lit(d.isoformat()).alias("run_date"), F.lit(_next_midnight_micros(d)).alias("cutoff"))
            for d in days
        ]
    )
    loaded = F.col("_loaded")
    day_key = Window.partitionBy("ticker", "DATE")
    # Lines without a ticker belong to no snapshot; dropping them up front
    # lets every branch below share one shuffle of the lines.
    lines = bars.where(F.col("ticker").isNotNull() & parse_day("DATE").isNotNull()).select(
        "ticker", "DATE", *BAR_VALUES, "fetched_at", F.unix_micros("fetched_at").alias("_loaded")
    )
    in_order = day_key.orderBy(loaded, *[F.col(c).asc_nulls_first() for c in BAR_VALUES])
    first_of_load = F.coalesce(F.lag(loaded).over(in_order) != loaded, F.lit(True))
    versions = lines.withColumn("_first", first_of_load).where("_first").drop("_first")
    later = day_key.orderBy(loaded).rangeBetween(1, Window.unboundedFollowing)
    versions = versions.withColumn("_next", F.min(loaded).over(later))
    nxt = F.col("_next")
    current_at = F.filter(pairs, lambda p: (loaded < p["cutoff"]) & (nxt.isNull() | (nxt >= p["cutoff"])))
    tagged = versions.select(
        F.explode(current_at).alias("_run"), "ticker", "DATE", *BAR_VALUES, "fetched_at"
    ).select(F.col("_run.run_date").alias("run_date"), "ticker", "DATE", *BAR_VALUES, "fetched_at")
    scope = ["run_date"]
    return P.price_snapshots(P.dated_lines(tagged, scope), latest, scope)


def _next_midnight_micros(day: dt.date) -> int:
    """Epoch microseconds of 00:00 UTC on the day after ``day``."""
    midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return int(midnight.timestamp()) * 1_000_000


def utc_micros(moment: str) -> int:
    """Epoch microseconds of an ISO day or time, read as UTC."""
    t = dt.datetime.fromisoformat(moment)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1_000_000)


def month_ends(year: int) -> list[dt.date]:
    out = []
    for month in range(1, 13):
        first_next = dt.date(year + (month == 12), month % 12 + 1, 1)
        out.append(first_next - dt.timedelta(days=1))
    return out
