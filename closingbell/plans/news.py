"""News items of all tickers, collected from their downloaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.session import run_dir
from closingbell.sinks import tables as sinks
from closingbell.sources import files as FL
from closingbell.sources import tables


def ingest_news(files: DataFrame, path: str) -> None:
    """Append the items of news files that ``<path>/items`` does not hold yet.

    An item is stored once for each ticker and wording, however many files
    have it.  ``<path>/files`` gets one row for each file without items, and
    each such file once.
    """
    spark, names = files.sparkSession, schemas.NEWS.fieldNames()
    news = files.where("kind = 'news'")
    items = FL.parse_news_files(news).distinct()
    stored = sinks.read_stored(spark, f"{path}/items", schemas.NEWS)
    new = items.alias("new").join(stored.alias("old"), [F.col(f"new.{x}").eqNullSafe(F.col(f"old.{x}")) for x in names], "left_anti")
    sinks.append(new.select(*names).checkpoint(), f"{path}/items")
    bare = FL.classify_files(news).where("status <> 'data'").select(*schemas.BARE_FILES.fieldNames())
    reported = sinks.read_stored(spark, f"{path}/files", schemas.BARE_FILES)
    sinks.append(bare.join(reported, "file_id", "left_anti").checkpoint(), f"{path}/files")


def news_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All news items of a download folder.  The files come in two runs, and
    those of the first are read again in the second, which adds nothing."""
    path, files = run_dir(spark, "news"), tables.download_folder(spark, data_dir)
    first = files.agg(F.min("fetched_at")).first()[0]
    if first is not None:
        ingest_news(files.where(F.to_date("fetched_at") == F.to_date(F.lit(first))), path)
    ingest_news(files, path)
    return sinks.read_stored(spark, f"{path}/items", schemas.NEWS)
