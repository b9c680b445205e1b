"""The stored current-bars table: one line per ticker and day, upserted.

Upserting merges new lines with the stored lines of the tickers they touch
(latest load wins, as in :func:`closingbell.operators.prices.latest_fetch_per_day`)
and replaces only those tickers' partitions.  The merge is written in full
before the table's files are swapped (see
:func:`closingbell.sinks.tables.replace_keys`), because the write replaces
the very files it read.  Applying loads in several batches gives the same table as
merging them all at once, and merging a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.functions.dates import parse_day
from closingbell.operators import prices as P
from closingbell.plans import daily
from closingbell.plans.sql_common import CURRENT_BARS
from closingbell.session import per_key_table, run_dir
from closingbell.sinks import tables as sinks
from closingbell.sources import files as FL
from closingbell.sources import tables

KEY = "ticker_key"
BAR_FIELDS = schemas.DAILY_BARS.fieldNames()


def read_current(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_stored(spark, path, schemas.DAILY_BARS, key_col=KEY)


def upsert_bars(new_lines: DataFrame, path: str, touched: DataFrame | None = None) -> None:
    """Merge ``new_lines`` (ticker, DATE..VOLUME, fetched_at) into the table.
    ``touched`` are the tickers that have a new line with a readable DATE, for
    callers that have stored them already."""
    spark = new_lines.sparkSession
    fresh = new_lines.select(*BAR_FIELDS).where(parse_day("DATE").isNotNull())
    if touched is None:
        touched = per_key_table(fresh.select("ticker").distinct())
    stored = read_current(spark, path).join(touched, "ticker", "left_semi")
    merged = P.latest_fetch_per_day(stored.unionByName(fresh))
    # Each touched ticker has at least the line that touched it.
    sinks.replace_keys(merged, path, KEY, touched, key_expr="ticker", unique=None, exact=True)


def bars_latest_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the loaded lines in two batches (by load time) into an empty
    current-bars table and read it back."""
    path = f"{run_dir(spark, 'current_bars')}/bars"
    bars = tables.daily_bars(spark, data_dir)
    cutoff = F.lit(daily.utc_micros("2026-07-01"))
    upsert_bars(bars.where(F.unix_micros("fetched_at") < cutoff), path)
    upsert_bars(bars.where(F.unix_micros("fetched_at") >= cutoff), path)
    return read_current(spark, path)


def bars_upsert_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current bars from the loaded lines, then the downloaded price files
    merged in twice; the second merge changes nothing."""
    path = f"{run_dir(spark, 'bars_from_files')}/bars"
    upsert_bars(tables.daily_bars(spark, data_dir), path)
    parsed = FL.parse_price_files(tables.fetched_files(spark, data_dir)).drop("file_id")
    upsert_bars(parsed, path)
    upsert_bars(parsed, path)
    return read_current(spark, path)


def append_price_files(files: DataFrame, path: str) -> int:
    """Append the lines of downloaded price files to a bar-lines table (with
    their ``file_id``), skipping files already appended; returns the number
    of files appended.  Zero-byte and header-only files add nothing."""
    return sinks.append_new(FL.parse_price_files(files), path, "file_id")


BARS_LATEST_FETCH_SQL = f"WITH {CURRENT_BARS} SELECT * FROM current_bars"
