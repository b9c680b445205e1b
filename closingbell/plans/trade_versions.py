"""The stored trades: every version that arrived, resolved when read.

A batch of arrivals only appends its own rows, so its cost does not grow with
the table.  Readers take the latest version of each trade.  Compaction writes
the current versions as a new generation and then records it; readers start at
the recorded one.  A compaction that stopped midway leaves versions that are in
the table anyway, so they change nothing.  Folders of older generations are no
longer read and can be deleted by the storage's own retention rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from closingbell import schemas
from closingbell.operators import trades as T
from closingbell.plans import daily
from closingbell.session import run_dir
from closingbell.sinks import tables as sinks
from closingbell.sources import tables

GENERATION = StructField("generation", IntegerType())
# Arrival times that part the batches of the packaged scenario (UTC).
BATCHES = ["2025-01-01", "2026-07-01"]


def generation(spark: SparkSession, store: str) -> int:
    """The generation that readers start at and batches are appended to."""
    return sinks.read_stored(spark, f"{store}/generations", StructType([GENERATION])).agg(F.max("generation")).first()[0] or 0


def append_versions(trades: DataFrame, store: str) -> None:
    """Add a batch of arrivals.  Adding it twice changes no current trade."""
    now = generation(trades.sparkSession, store)
    rows = trades.select(*schemas.TRADES.fieldNames(), F.lit(now).alias("generation"))
    rows.write.partitionBy("generation").mode("append").parquet(f"{store}/versions")


def current_trades(spark: SparkSession, store: str) -> DataFrame:
    """One row per trade id: its latest arrival, whatever order it came in."""
    versions = sinks.read_stored(spark, f"{store}/versions", StructType([*schemas.TRADES, GENERATION]))
    return T.latest_trade_versions(versions.where(F.col("generation") >= generation(spark, store)))


def compact(spark: SparkSession, store: str) -> None:
    """Keep only current versions for readers.  No batch may be appended
    while this runs."""
    after = generation(spark, store) + 1
    current_trades(spark, store).withColumn("generation", F.lit(after)).write.partitionBy("generation").mode("append").parquet(f"{store}/versions")
    sinks.append(spark.createDataFrame([(after,)], StructType([GENERATION])), f"{store}/generations")


def trades_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trade feed in three batches, the last arrivals first, with a
    compaction in between, and read the current trades."""
    store, trades = run_dir(spark, "trades"), tables.trades(spark, data_dir)
    arrived = F.unix_micros("received_at")
    low, high = (F.lit(daily.utc_micros(day)) for day in BATCHES)
    append_versions(trades.where(arrived >= high), store)
    append_versions(trades.where((arrived >= low) & (arrived < high)), store)
    compact(spark, store)
    append_versions(trades.where((arrived < low) | arrived.isNull()), store)
    return current_trades(spark, store)


TRADES_LATEST_VERSION_SQL = """SELECT _id, client_id, ticker, trans_type, fullfilled, book_value, ask_price, trans_volume,
  trans_date, fullfilled_date, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY received_at DESC, client_id NULLS FIRST, ticker NULLS FIRST,
    trans_type NULLS FIRST, fullfilled NULLS FIRST, book_value NULLS FIRST, ask_price NULLS FIRST,
    trans_volume NULLS FIRST, trans_date NULLS FIRST, fullfilled_date NULLS FIRST) AS rn FROM trades) WHERE rn = 1"""
