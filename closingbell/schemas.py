"""Declared schemas of the inputs and outputs.

Every value a CSV or JSON reader gives as text stays text; only loader
metadata (load times, file ids) is typed.  Reading with these schemas keeps
ticker ``0700`` a string and avoids schema inference jobs.
"""

from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


BAR_VALUES = ["OPEN", "HIGH", "LOW", "CLOSE", "VOLUME"]
BAR_COLUMNS = ["DATE", *BAR_VALUES]

DAILY_BARS = StructType(
    _text("ticker", *BAR_COLUMNS) + [StructField("fetched_at", TimestampType(), True)]
)

OPTION_COLUMNS = ["IDENTIFIER", "TICKER", "EXPIRATION", "STRIKE", "TYPE"]
OPTION_LISTINGS = StructType(
    _text(*OPTION_COLUMNS, "dir_ticker") + [StructField("fetched_at", TimestampType(), True)]
)

COMPANIES = StructType(_text("TICKER", "NAME", "LEI", "CIK", "LATEST_FILING_DATE"))

TICKER_LIST = StructType(_text("name", "supported"))

HOLDING_COLUMNS = ["asofdate", "ticker", "company_name", "volume", "client", "value_usd", "acc_type"]
HOLDINGS = StructType(_text(*HOLDING_COLUMNS))

TRADE_TEXT_COLUMNS = [
    "_id", "client_id", "ticker", "trans_type", "fullfilled", "book_value",
    "ask_price", "trans_volume", "trans_date", "fullfilled_date",
]
TRADES = StructType(_text(*TRADE_TEXT_COLUMNS) + [StructField("received_at", TimestampType(), True)])
# The same fields as a client system exports them, without the arrival time.
TRADES_EXPORT = StructType(_text(*TRADE_TEXT_COLUMNS))

FETCHED_FILES = StructType(
    [
        StructField("file_id", LongType(), True),
        StructField("path", StringType(), True),
        StructField("kind", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("body", StringType(), True),
    ]
)

NEWS = StructType(_text("ticker", "TITLE", "PUBLICATION_DATE", "URL", "SUMMARY"))
# Downloaded files that hold no data lines.
BARE_FILES = StructType([StructField("file_id", LongType(), True), *_text("path", "status")])

SNAPSHOT_COLUMNS = [
    "asofDate", "open", "high", "low", "close", "trade_volume", "snapshot_type", "ticker", "_id",
]
PRICE_SNAPSHOTS = StructType(_text(*SNAPSHOT_COLUMNS))

INVENTORY_COLUMNS = [
    "ticker", "company_name", "legal_entity_identifier", "central_index_key", "latest_filing_date",
]
INVENTORY = StructType(_text(*INVENTORY_COLUMNS, "supported"))

CONTRACT_COLUMNS = [
    "_id", "isExpired", "identifier", "company_name", "ticker", "expiration",
    "strike", "type", "legal_entity_identifier", "central_index_key",
]
OPTION_CONTRACTS = StructType(_text(*CONTRACT_COLUMNS))

RATING_COLUMNS = ["analysis", "CLOSE", "OPEN", "_id", "ask_price", "book_value", "client_id"]
TRADE_RATINGS = StructType(_text(*RATING_COLUMNS))

CSV_HEADER = ArrayType(StringType())

TABLES = {
    "daily_bars": DAILY_BARS,
    "option_listings": OPTION_LISTINGS,
    "companies": COMPANIES,
    "ticker_list": TICKER_LIST,
    "holdings": HOLDINGS,
    "trades": TRADES,
    "fetched_files": FETCHED_FILES,
    "download_folder": FETCHED_FILES,
}
