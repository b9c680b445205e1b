"""The daily job straight from the files of a download folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from closingbell import schemas
from closingbell.operators import inventory as I
from closingbell.plans import daily
from closingbell.plans.options import REPORT_AS_OF, read_contracts
from closingbell.session import per_key_table, run_dir
from closingbell.sinks import tables as sinks
from closingbell.sources import files as FL
from closingbell.sources import tables

_BROKEN = "_broken"


def json_rows(files: DataFrame, kind: str, schema: StructType) -> DataFrame:
    """The JSON objects of files that hold one on each line, as text columns.

    Bare values such as ``true`` or ``10.50`` become that text; lines that
    are no JSON object are dropped."""
    spark, path = files.sparkSession, run_dir(files.sparkSession, "json_lines")
    lines = files.where(F.col("kind") == kind).select(F.explode(F.split("body", "\r?\n")).alias("line"))
    # The JSON file reader keeps 10.50 as it is; from_json would make it 10.5.
    lines.where(r"line rlike '^\\s*[{]'").write.text(path)
    wide = StructType([*schema, StructField(_BROKEN, StringType())])
    rows = spark.read.schema(wide).option("columnNameOfCorruptRecord", _BROKEN).json(path)
    return rows.where(F.col(_BROKEN).isNull()).select(*schema.fieldNames())


def downloaded_inputs(files: DataFrame) -> daily.DailyInputs:
    """What the daily job reads, from the newest version of each file that is
    not empty.  Option lines and trades are those of listed tickers with
    prices, the ones that the job refreshes."""
    newest = per_key_table(FL.newest_versions(files))
    bars = per_key_table(FL.parse_price_files(newest).drop("file_id"))
    listed = FL.parse_files(newest, "list", ["name"], schemas.TICKER_LIST.fieldNames())
    listed = per_key_table(listed.select(*schemas.TICKER_LIST.fieldNames()))
    refreshed = per_key_table(I.tickers_with_prices(listed, bars))
    dirs = refreshed.withColumnRenamed("ticker", "dir_ticker")
    trades = json_rows(newest, "trades", schemas.TRADES_EXPORT).join(refreshed, "ticker", "left_semi")
    return daily.DailyInputs(
        bars=bars,
        listed=listed,
        companies=FL.parse_files(newest, "companies", ["TICKER"], schemas.COMPANIES.fieldNames()).select(*schemas.COMPANIES.fieldNames()),
        listings=FL.parse_option_files(newest).drop("file_id").join(dirs, "dir_ticker", "left_semi"),
        trades=trades.withColumn("received_at", F.lit(None).cast("timestamp")),
        holdings=json_rows(newest, "clients", schemas.HOLDINGS),
        option_dirs=FL.refreshed_option_dirs(newest).join(dirs, "dir_ticker", "left_semi"),
    )


def run_from_downloads(files: DataFrame, store: str, as_of: str | None = None) -> daily.RunReport:
    """Run all jobs over downloaded files (``file_id, path, kind, fetched_at,
    body``).  Files without data lines are listed in ``<store>/bare_files``
    and clear nothing, but for options files with only a header."""
    inputs = downloaded_inputs(files)
    report = daily.daily_run(files.sparkSession, inputs, store, update_inventory=True, update_options=True, update_trades=True, as_of=as_of)
    status = per_key_table(FL.classify_files(files.where(F.col("kind").isin(*FL.HEADER_FIELDS))))
    sinks.replace_all(status.where("status <> 'data'").select(*schemas.BARE_FILES.fieldNames()), f"{store}/bare_files")
    return report


def stored_collections(spark: SparkSession, store: str) -> DataFrame:
    """The four stored tables in one, told apart by ``collection``; columns
    that a table lacks are NULL."""
    stored = {
        "price": daily.read_prices(spark, store),
        "inventory": sinks.read_stored(spark, f"{store}/inventory", schemas.INVENTORY),
        "option_contracts": read_contracts(spark, f"{store}/option_contracts"),
        "trade_ratings": sinks.read_stored(spark, f"{store}/trade_ratings", schemas.TRADE_RATINGS, key_col=daily.PRICE_KEY).withColumnsRenamed({"CLOSE": "close", "OPEN": "open"}),
    }
    every = None
    for name, rows in stored.items():
        rows = rows.withColumn("collection", F.lit(name))
        every = rows if every is None else every.unionByName(rows, allowMissingColumns=True)
    return every.select(
        "collection", "_id", "ticker", "asofDate", "open", "high", "low", "close", "trade_volume", "snapshot_type", "company_name",
        "legal_entity_identifier", "central_index_key", "latest_filing_date", "supported", "isExpired", "identifier", "expiration",
        "strike", "type", "analysis", "ask_price", "book_value", "client_id",
    )


def daily_run_from_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """All jobs over a download folder into an empty store, and what it holds then."""
    store = run_dir(spark, "downloads")
    run_from_downloads(tables.download_folder(spark, data_dir), store, REPORT_AS_OF)
    return stored_collections(spark, store)
