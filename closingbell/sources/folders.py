"""Inputs as a download job leaves them on shared storage.

Layout below a home folder::

    <home>/<ticker>/price.csv      daily bars of one ticker
    <home>/<ticker>/options.csv    option contracts listed for one ticker
    <home>/companies.csv           company inventory
    <home>/list.csv                tickers to process
    <clients>/*.json               client holdings and trades, JSON lines

Per-ticker files are read with Spark's ``binaryFile`` source into the shape
of :data:`closingbell.schemas.FETCHED_FILES` (one row per file, whole text),
so :mod:`closingbell.sources.files` finds each file's own header and binds
values by name.  One listing covers every ticker; the number of Spark jobs
does not grow with the number of files.  Flat CSV and JSON exports are read
with Spark's own readers and declared text schemas.

A missing input or a zero-byte file reads as no rows of the declared shape:
it never fails a run, and it never clears stored rows on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from closingbell import schemas

# File names of the per-ticker downloads and the kind each one carries.
DOWNLOAD_KINDS = {"price.csv": "price", "options.csv": "options"}


def _missing(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND"


def read_downloads(spark: SparkSession, home: str, kinds: Sequence[str] | None = None) -> DataFrame:
    """Every ``<home>/<ticker>/<name>.csv`` of a known kind, one row per file:
    ``file_id`` (a hash of the relative path and modification time),
    ``path`` as ``<ticker>/<file>``, ``kind``, ``fetched_at`` (modification
    time, UTC) and ``body`` (the whole text, UTF-8).

    Only the two folder levels below ``home`` are listed.  A missing home
    reads as no files, and Spark's file scan skips zero-byte files, so an
    empty download is the same as an absent one: it adds and clears
    nothing.  ``kinds`` limits the kinds read (default: all).
    """
    names = [n for n, k in DOWNLOAD_KINDS.items() if kinds is None or k in kinds]
    glob = "{" + ",".join(names) + "}"
    try:
        raw = spark.read.format("binaryFile").load(f"{home.rstrip('/')}/*/{glob}")
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], schemas.FETCHED_FILES)
        raise
    relative = F.regexp_extract("path", r"([^/]+/[^/]+)$", 1)
    file_name = F.substring_index(relative, "/", -1)
    kind = F.element_at(F.create_map(*[F.lit(x) for kv in DOWNLOAD_KINDS.items() for x in kv]), file_name)
    staged = raw.select(
        relative.alias("path"),
        kind.alias("kind"),
        F.col("modificationTime").alias("fetched_at"),
        F.decode("content", "UTF-8").alias("body"),
    )
    return staged.select(
        F.xxhash64("path", "fetched_at").alias("file_id"), "path", "kind", "fetched_at", "body"
    )


def read_csv_table(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """A CSV export with a header line, values bound to ``columns`` by header
    name (absent names are NULL, extra columns ignored).  Quotes are undone
    with doubled-quote escapes; every value stays text.  A missing path or a
    zero-byte file gives no rows."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    try:
        raw = spark.read.option("header", True).option("escape", '"').csv(path)
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], schema)
        raise
    present = set(raw.columns)
    return raw.select(*[(F.col(f"`{c}`") if c in present else F.lit(None).cast("string")).alias(c) for c in columns])


def read_json_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON lines with a declared schema of text fields: a bare ``true`` or
    ``10.50`` arrives as that text.  A missing path gives no rows."""
    try:
        return spark.read.schema(schema).json(path)
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], schema)
        raise


def read_companies(spark: SparkSession, home: str) -> DataFrame:
    """The company inventory export, as :data:`closingbell.schemas.COMPANIES`."""
    return read_csv_table(spark, f"{home.rstrip('/')}/companies.csv", schemas.COMPANIES.fieldNames())


def read_ticker_list(spark: SparkSession, home: str) -> DataFrame:
    """The list of tickers to process, as :data:`closingbell.schemas.TICKER_LIST`."""
    return read_csv_table(spark, f"{home.rstrip('/')}/list.csv", schemas.TICKER_LIST.fieldNames())


def read_holdings(spark: SparkSession, path: str) -> DataFrame:
    """Client holdings exported as JSON lines."""
    return read_json_table(spark, path, schemas.HOLDINGS)


def read_trade_export(spark: SparkSession, path: str) -> DataFrame:
    """Client trades exported as JSON lines (no arrival time)."""
    return read_json_table(spark, path, schemas.TRADES_EXPORT)
