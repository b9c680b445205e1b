"""Streaming versions of the rating, trade, price and option jobs.

Sources are folders where new Parquet files land (``landing_stream``).  The
rating stream is a stream-static left join into a file sink, which commits
each micro-batch exactly once through its own log.  The other jobs keep
their state in stored tables and update them per micro-batch with
``foreachBatch``; each update is idempotent (merging the same lines again
gives the same table), so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from closingbell import schemas
from closingbell.functions.dates import parse_day
from closingbell.operators import options as O
from closingbell.operators import prices as P
from closingbell.operators import trades as T
from closingbell.plans import current_bars, daily, trade_versions
from closingbell.session import per_key_table
from closingbell.sinks import tables as sinks
from closingbell.sources import files as FL


def landing_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``path``.

    A batch takes in all files that have arrived, unless ``files_per_batch``
    limits it: each batch reads the stored table or the price lines again, so
    a batch per file would make the work grow with the square of the feed.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_rating_stream(
    trades: DataFrame, bars: DataFrame, sink_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Rate trades as they arrive against the static price lines; every
    arriving trade is rated once in the sink, late arrivals included (no
    watermark drops anything: the join keeps no state)."""
    rated = T.rate_trades(trades, bars)
    writer = rated.writeStream.format("parquet").option("path", sink_path).option(
        "checkpointLocation", checkpoint
    ).outputMode("append")
    return _run(writer, available_now)


def start_trade_version_stream(
    trades: DataFrame, store: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Add arriving trades to the stored versions.  A batch only appends its
    own rows; one that is repeated after a restart changes no current trade."""
    writer = trades.writeStream.foreachBatch(lambda df, _id: trade_versions.append_versions(df, store)).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, available_now)


def update_snapshots(batch: DataFrame, store: str, latest: int = 10) -> None:
    """Merge arriving price lines into the current bars and re-emit the full
    snapshots of every ticker that received a line, late loads and
    corrections included."""
    spark = batch.sparkSession
    current = f"{store.rstrip('/')}/current_bars"
    lines = batch.select(*schemas.DAILY_BARS.fieldNames())
    # Stored, as each step that uses the tickers would read the arriving lines again.
    dated = F.bool_or(parse_day("DATE").isNotNull()).alias("dated")
    tickers = per_key_table(lines.groupBy("ticker").agg(dated))
    current_bars.upsert_bars(lines, current, tickers.where("dated").select("ticker"))
    touched = tickers.select("ticker")
    bars = current_bars.read_current(spark, current).join(touched, "ticker", "left_semi")
    snapshots = P.consolidated_snapshots(bars, latest, merged=True)
    sinks.replace_keys(snapshots, daily.price_path(store), daily.PRICE_KEY, touched, key_expr="ticker")


def start_snapshot_stream(
    bars: DataFrame, store: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    writer = bars.writeStream.foreachBatch(lambda df, _id: update_snapshots(df, store)).option(
        "checkpointLocation", checkpoint
    )
    return _run(writer, available_now)


def update_option_contracts(
    batch: DataFrame, companies: DataFrame, store: str, as_of: str | dt.date | None = None
) -> None:
    """Replace the contracts of each directory whose options file arrived.

    Per directory only the newest file counts (latest fetched_at, then the
    highest file_id), also against files applied by earlier batches, so an
    older file arriving late never undoes a newer one.  Zero-byte files
    change nothing; a header-only file clears its directory.
    """
    spark = batch.sparkSession
    versions_path = f"{store.rstrip('/')}/option_file_versions"
    version_schema = "dir_ticker string, fetched_at timestamp, file_id bigint"
    candidates = (
        batch.where(F.col("kind") == "options")
        .select("file_id", "fetched_at", F.substring_index("path", "/", 1).alias("dir_ticker"), "path", "kind", "body")
        .where(FL.header_position(FL.file_lines(), FL.OPTION_HEADER) > 0)
    )
    newest = candidates.groupBy("dir_ticker").agg(F.max(F.struct("fetched_at", "file_id")).alias("_v"))
    applied = (
        spark.read.schema(version_schema).parquet(versions_path)
        if sinks.table_exists(spark, versions_path)
        else spark.createDataFrame([], version_schema)
    )
    prior = applied.select("dir_ticker", F.struct("fetched_at", "file_id").alias("_p"))
    winners = newest.join(prior, "dir_ticker", "left").where(F.col("_p").isNull() | (F.col("_v") > F.col("_p")))
    chosen_ids = winners.select(F.col("_v.file_id").alias("file_id"))
    files = candidates.join(chosen_ids, "file_id", "left_semi").drop("dir_ticker")
    listings = FL.parse_option_files(files).drop("file_id")
    contracts = O.live_contracts(listings, companies, as_of, keep_dir=True)
    refreshed = winners.select("dir_ticker")
    sinks.replace_keys(
        contracts, f"{store.rstrip('/')}/option_contracts", "dir_ticker", refreshed, unique=None
    )
    new_versions = winners.select("dir_ticker", "_v.fetched_at", "_v.file_id")
    kept = applied.join(new_versions.select("dir_ticker"), "dir_ticker", "left_anti")
    sinks.replace_all(kept.unionByName(new_versions).checkpoint(), versions_path)


def read_option_contracts(spark: SparkSession, store: str) -> DataFrame:
    return sinks.read_stored(
        spark, f"{store.rstrip('/')}/option_contracts", schemas.OPTION_CONTRACTS, key_col="dir_ticker"
    )


def start_option_file_stream(
    files: DataFrame,
    companies: DataFrame,
    store: str,
    checkpoint: str,
    as_of: str | dt.date | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    writer = files.writeStream.foreachBatch(
        lambda df, _id: update_option_contracts(df, companies, store, as_of)
    ).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)
