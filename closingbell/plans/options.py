"""Option contract jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators import options as O
from closingbell.plans.sql_common import parsed_day, valid_day
from closingbell.session import run_dir
from closingbell.sinks import tables as sinks
from closingbell.sources import tables

# The as-of day the packaged queries report against; jobs take it as an
# argument that defaults to today.
REPORT_AS_OF = "2026-12-31"
LATER_AS_OF = "2027-06-30"
# The directory that the job for a single one reports on.
REPORT_DIR = "XQZ"


def options_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.clean_options(tables.option_listings(spark, data_dir))


def option_expiry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.option_expiry_status(tables.option_listings(spark, data_dir), REPORT_AS_OF)


def options_with_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.options_with_company(tables.option_listings(spark, data_dir), tables.companies(spark, data_dir))


def live_contracts(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = REPORT_AS_OF) -> DataFrame:
    return O.live_contracts(tables.option_listings(spark, data_dir), tables.companies(spark, data_dir), as_of)


def store_contracts(
    listings: DataFrame,
    companies: DataFrame,
    store_path: str,
    as_of: str | dt.date | None = None,
    refreshed: DataFrame | None = None,
) -> list[str]:
    """Replace each refreshed directory's stored contracts with its live ones.

    The refreshed directories (``dir_ticker``) default to those with lines
    in ``listings``, so a directory whose contracts all expired is cleared,
    while a directory with no file in this batch keeps its rows.  Pass the
    directories of the files read to also clear those whose file held only
    a header.  Returns the cleared directories.
    """
    batch = O.live_contracts(listings, companies, as_of, keep_dir=True)
    if refreshed is None:
        refreshed = listings.select("dir_ticker").distinct()
    return sinks.replace_keys(batch, store_path, "dir_ticker", refreshed, unique=None)


def read_contracts(spark: SparkSession, store_path: str) -> DataFrame:
    return sinks.read_stored(spark, store_path, schemas.OPTION_CONTRACTS, key_col="dir_ticker")


def option_contract_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live contracts at the report day, stored per directory ticker."""
    path = f"{run_dir(spark, 'options')}/option_contracts"
    listings = tables.option_listings(spark, data_dir)
    store_contracts(listings, tables.companies(spark, data_dir), path, REPORT_AS_OF)
    return read_contracts(spark, path)


def option_contract_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate twice, the second time half a year later; the stored
    table reflects only the second run."""
    path = f"{run_dir(spark, 'options_rerun')}/option_contracts"
    listings = tables.option_listings(spark, data_dir)
    companies = tables.companies(spark, data_dir)
    store_contracts(listings, companies, path, REPORT_AS_OF)
    store_contracts(listings, companies, path, LATER_AS_OF)
    return read_contracts(spark, path)


def option_contract_single_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all directories, then one of them alone half a year later:
    only its stored contracts change."""
    path = f"{run_dir(spark, 'options_single')}/option_contracts"
    listings = tables.option_listings(spark, data_dir)
    companies = tables.companies(spark, data_dir)
    store_contracts(listings, companies, path, REPORT_AS_OF)
    store_contracts(listings.where(F.col("dir_ticker") == REPORT_DIR), companies, path, LATER_AS_OF)
    return read_contracts(spark, path)


def options_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.contracts_of_type(live_contracts(spark, data_dir), "call")


def options_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.contracts_of_type(live_contracts(spark, data_dir), "put")


def live_contracts_by_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.contracts_by_expiry(live_contracts(spark, data_dir))


def json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.json_documents(live_contracts(spark, data_dir))


def option_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.option_orphans(tables.option_listings(spark, data_dir), tables.companies(spark, data_dir))


def option_ticker_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.option_ticker_mismatch(tables.option_listings(spark, data_dir))


OPTIONS_CLEAN_SQL = """SELECT IDENTIFIER AS identifier, TICKER AS ticker, EXPIRATION AS expiration,
  STRIKE AS strike, TYPE AS type FROM option_listings"""

OPTION_EXPIRY_STATUS_SQL = f"""SELECT IDENTIFIER AS identifier, TICKER AS ticker, EXPIRATION AS expiration,
  CASE WHEN {parsed_day('EXPIRATION')} < DATE '{REPORT_AS_OF}' THEN EXPIRATION
       WHEN {parsed_day('EXPIRATION')} >= DATE '{REPORT_AS_OF}' THEN 'effective' END AS isExpired
FROM option_listings"""

_INV = """SELECT coalesce(TICKER, 'N/A') AS ticker, coalesce(NAME, 'N/A') AS company_name,
  coalesce(LEI, 'N/A') AS legal_entity_identifier, coalesce(CIK, 'N/A') AS central_index_key FROM companies"""

_JOINED = f"""SELECT o.IDENTIFIER AS identifier, i.company_name, o.TICKER AS ticker, o.EXPIRATION AS expiration,
  o.STRIKE AS strike, o.TYPE AS type, i.legal_entity_identifier, i.central_index_key, o.dir_ticker
FROM option_listings o LEFT JOIN ({_INV}) i ON o.TICKER = i.ticker"""

OPTIONS_WITH_COMPANY_SQL = f"""SELECT identifier, company_name, ticker, expiration, strike, type,
  legal_entity_identifier, central_index_key FROM ({_JOINED}) j"""


def live_contracts_sql(as_of: str, dir_ticker: str | None = None, but: str | None = None) -> str:
    only_dir = f" AND dir_ticker = '{dir_ticker}'" if dir_ticker else f" AND dir_ticker <> '{but}'" if but else ""
    return f"""SELECT ticker || '_' || CAST(n AS VARCHAR) AS _id, 'effective' AS isExpired, identifier, company_name,
  ticker, expiration, strike, type, legal_entity_identifier, central_index_key FROM (
  SELECT *, row_number() OVER (PARTITION BY dir_ticker ORDER BY identifier NULLS FIRST, company_name NULLS FIRST,
    ticker NULLS FIRST, expiration NULLS FIRST, strike NULLS FIRST, type NULLS FIRST,
    legal_entity_identifier NULLS FIRST, central_index_key NULLS FIRST) - 1 AS n FROM ({_JOINED}) j) x
WHERE {valid_day('expiration')} AND {parsed_day('expiration')} >= DATE '{as_of}'{only_dir}"""


LIVE_CONTRACTS_SQL = live_contracts_sql(REPORT_AS_OF)
OPTION_CONTRACT_CONSOLIDATION_SQL = LIVE_CONTRACTS_SQL
OPTION_CONTRACT_RERUN_SQL = live_contracts_sql(LATER_AS_OF)
OPTION_CONTRACT_SINGLE_TICKER_SQL = f"""{live_contracts_sql(REPORT_AS_OF, but=REPORT_DIR)}
UNION ALL {live_contracts_sql(LATER_AS_OF, REPORT_DIR)}"""
OPTIONS_CALLS_SQL = f"SELECT * FROM ({LIVE_CONTRACTS_SQL}) l WHERE type = 'call'"
OPTIONS_PUTS_SQL = f"SELECT * FROM ({LIVE_CONTRACTS_SQL}) l WHERE type = 'put'"
LIVE_CONTRACTS_BY_EXPIRY_SQL = f"""SELECT ticker, expiration, count(*) FILTER (WHERE type = 'call') AS calls,
  count(*) FILTER (WHERE type = 'put') AS puts,
  count(*) FILTER (WHERE type IS NULL OR type NOT IN ('call', 'put')) AS other
FROM ({LIVE_CONTRACTS_SQL}) l GROUP BY ticker, expiration"""
OPTION_ORPHANS_SQL = """SELECT IDENTIFIER, TICKER, dir_ticker FROM option_listings
WHERE TICKER IS NULL OR TICKER NOT IN (SELECT TICKER FROM companies WHERE TICKER IS NOT NULL)"""
OPTION_TICKER_MISMATCH_SQL = """SELECT IDENTIFIER, TICKER, dir_ticker, fetched_at FROM option_listings
WHERE TICKER IS NULL OR TICKER <> dir_ticker"""
