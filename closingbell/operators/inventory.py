"""Company inventory and the ticker universe.

The inventory and the ticker list are dimension tables (one row per company
or listed name).  Joins against them are left to Spark's size check: they are
broadcast when their measured size is under the threshold and sort-merged
otherwise, so nothing assumes they stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.functions.text import fill_na_text
from closingbell.operators.numbering import number_rows
from closingbell.schemas import INVENTORY_COLUMNS

# Inventory file columns and their report names.
INVENTORY_RENAMES = [
    ("TICKER", "ticker"),
    ("NAME", "company_name"),
    ("LEI", "legal_entity_identifier"),
    ("CIK", "central_index_key"),
    ("LATEST_FILING_DATE", "latest_filing_date"),
]


def clean_inventory(companies: DataFrame, *also: str) -> DataFrame:
    """Report names, NULL replaced by "N/A"; all other text kept exactly
    (leading zeros of CIK, spaces and case of names).  Repeats kept; columns
    named in ``also`` come first, unchanged."""
    return companies.select(*also, *[fill_na_text(src).alias(dst) for src, dst in INVENTORY_RENAMES])


def inventory_with_ids(companies: DataFrame) -> DataFrame:
    """Cleaned inventory with ``_id`` numbering the rows from 0 in ascending
    order of the five cleaned columns; exact repeats take consecutive ids."""
    numbered = number_rows(clean_inventory(companies), INVENTORY_COLUMNS, name="_id")
    return numbered.select("_id", *INVENTORY_COLUMNS)


def inventory_supported(companies: DataFrame, ticker_list: DataFrame) -> DataFrame:
    """Cleaned inventory with the supported text of every list row whose name
    equals the ticker exactly; NULL when the ticker is not listed, one row per
    matching list row when listed twice.  The flag is not interpreted."""
    listed = ticker_list.select(F.col("name").alias("_listed"), F.col("supported"))
    inv = clean_inventory(companies)
    return inv.join(listed, inv["ticker"] == listed["_listed"], "left").select(
        *INVENTORY_COLUMNS, "supported"
    )


def company_details(companies: DataFrame) -> DataFrame:
    """The columns option contracts take from the inventory, null-filled."""
    return clean_inventory(companies).select(
        "ticker", "company_name", "legal_entity_identifier", "central_index_key"
    )


def ticker_universe(ticker_list: DataFrame) -> DataFrame:
    """Distinct non-null listed names, compared exactly; supported ignored."""
    return ticker_list.where(F.col("name").isNotNull()).select(F.col("name").alias("ticker")).distinct()


def _priced_tickers(bars: DataFrame) -> DataFrame:
    # Distinct is combined map-side, so only distinct tickers are shuffled.
    return bars.select("ticker").distinct()


def tickers_with_prices(ticker_list: DataFrame, bars: DataFrame) -> DataFrame:
    """Listed tickers with at least one price line (bad lines count)."""
    return ticker_universe(ticker_list).join(_priced_tickers(bars), "ticker", "left_semi")


def tickers_skipped(ticker_list: DataFrame, bars: DataFrame) -> DataFrame:
    """Listed tickers without any price line."""
    return ticker_universe(ticker_list).join(_priced_tickers(bars), "ticker", "left_anti")


def listed_without_inventory(ticker_list: DataFrame, companies: DataFrame) -> DataFrame:
    """Listed tickers equal to the TICKER of no company row."""
    known = companies.where(F.col("TICKER").isNotNull()).select(F.col("TICKER").alias("ticker")).distinct()
    return ticker_universe(ticker_list).join(known, "ticker", "left_anti")


def inventory_duplicate_tickers(companies: DataFrame) -> DataFrame:
    """Non-null tickers on two or more company rows, with their distinct
    non-null names."""
    return (
        companies.where(F.col("TICKER").isNotNull())
        .groupBy("TICKER")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("NAME").alias("names"))
        .where(F.col("rows") >= 2)
    )
