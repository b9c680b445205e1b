"""Inventory and ticker-universe jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell import schemas
from closingbell.operators import inventory as I
from closingbell.session import run_dir
from closingbell.sinks import tables as sinks
from closingbell.sources import tables


def inventory_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned company rows with a unique row number ``_id``."""
    return I.inventory_with_ids(tables.companies(spark, data_dir))


def inventory_supported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned company rows with the supported text of their list rows."""
    return I.inventory_supported(tables.companies(spark, data_dir), tables.ticker_list(spark, data_dir))


def consolidate_inventory(spark: SparkSession, data_dir: str, store_path: str, fmt: str = "parquet") -> DataFrame:
    """Build the inventory with supported flags and fully replace the stored
    table at ``store_path``; returns the stored table read back."""
    sinks.replace_all(inventory_supported(spark, data_dir), store_path, fmt)
    return sinks.read_stored(spark, store_path, schemas.INVENTORY, fmt=fmt)


def inventory_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory job, stored in a fresh table below the shared folder."""
    return consolidate_inventory(spark, data_dir, f"{run_dir(spark, 'inventory')}/inventory")


def sink_replace_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully replace the stored inventory twice; one copy of the batch remains."""
    path = f"{run_dir(spark, 'inventory_replace')}/inventory"
    batch = inventory_supported(spark, data_dir)
    sinks.replace_all(batch, path)
    sinks.replace_all(batch, path)
    return sinks.read_stored(spark, path, schemas.INVENTORY)


def inventory_duplicate_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers on more than one company row."""
    return I.inventory_duplicate_tickers(tables.companies(spark, data_dir))


def listed_without_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed tickers without a company row."""
    return I.listed_without_inventory(tables.ticker_list(spark, data_dir), tables.companies(spark, data_dir))


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct listed name, whatever its supported flag."""
    return I.ticker_universe(tables.ticker_list(spark, data_dir))


def tickers_with_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed tickers that have price lines: the daily run refreshes these."""
    return I.tickers_with_prices(tables.ticker_list(spark, data_dir), tables.daily_bars(spark, data_dir))


def tickers_skipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed tickers without price lines: the daily run reports these."""
    return I.tickers_skipped(tables.ticker_list(spark, data_dir), tables.daily_bars(spark, data_dir))


_CLEAN = """SELECT coalesce(TICKER, 'N/A') AS ticker, coalesce(NAME, 'N/A') AS company_name,
  coalesce(LEI, 'N/A') AS legal_entity_identifier, coalesce(CIK, 'N/A') AS central_index_key,
  coalesce(LATEST_FILING_DATE, 'N/A') AS latest_filing_date FROM companies"""

INVENTORY_CLEAN_SQL = f"""SELECT row_number() OVER (ORDER BY ticker, company_name, legal_entity_identifier,
  central_index_key, latest_filing_date) - 1 AS _id, * FROM ({_CLEAN}) c"""

INVENTORY_SUPPORTED_SQL = f"""SELECT c.*, l.supported FROM ({_CLEAN}) c LEFT JOIN ticker_list l ON c.ticker = l.name"""
INVENTORY_CONSOLIDATION_SQL = INVENTORY_SUPPORTED_SQL
SINK_REPLACE_ALL_SQL = INVENTORY_SUPPORTED_SQL

INVENTORY_DUPLICATE_TICKERS_SQL = """SELECT TICKER, count(*) AS rows, count(DISTINCT NAME) AS names
FROM companies WHERE TICKER IS NOT NULL GROUP BY TICKER HAVING count(*) >= 2"""

TICKER_UNIVERSE_SQL = "SELECT DISTINCT name AS ticker FROM ticker_list WHERE name IS NOT NULL"

LISTED_WITHOUT_INVENTORY_SQL = """SELECT DISTINCT name AS ticker FROM ticker_list
WHERE name IS NOT NULL AND name NOT IN (SELECT TICKER FROM companies WHERE TICKER IS NOT NULL)"""

TICKERS_WITH_PRICES_SQL = """SELECT DISTINCT name AS ticker FROM ticker_list
WHERE name IS NOT NULL AND name IN (SELECT ticker FROM daily_bars)"""

TICKERS_SKIPPED_SQL = """SELECT DISTINCT name AS ticker FROM ticker_list
WHERE name IS NOT NULL AND name NOT IN (SELECT ticker FROM daily_bars)"""
