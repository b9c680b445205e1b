"""Jobs over the raw downloaded files (``fetched_files``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.plans import current_bars
from closingbell.session import run_dir
from closingbell.sinks import tables as sinks
from closingbell.sources import files as FL
from closingbell.sources import tables


def scan_optional_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.classify_files(tables.fetched_files(spark, data_dir))


def scan_csv_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.scan_preamble(tables.fetched_files(spark, data_dir))


def ingest_price_files(files: DataFrame, store: str) -> int:
    """Append the lines of new price files to ``bar_lines`` in ``store``, and
    report files without any in ``skipped_files``; returns the number of
    files appended.  A file that is read again adds nothing to either."""
    _report_skipped(files, "price", ["empty", "header_only"], store)
    return current_bars.append_price_files(files, f"{store}/bar_lines")


def ingest_option_files(files: DataFrame, store: str) -> int:
    """Append the lines of new options files to ``option_lines`` in ``store``.

    Zero-byte files are reported in ``skipped_files``.  ``refreshed_tickers``
    lists the directory tickers whose contracts these files replace: those
    with a header, even if no line follows it."""
    _report_skipped(files, "options", ["empty"], store)
    sinks.replace_all(FL.refreshed_option_dirs(files), f"{store}/refreshed_tickers")
    return sinks.append_new(FL.parse_option_files(files), f"{store}/option_lines", "file_id")


def _report_skipped(files: DataFrame, kind: str, statuses: list[str], store: str) -> None:
    found = FL.classify_files(files.where(F.col("kind") == kind)).where(F.col("status").isin(statuses))
    sinks.append_new(found.select("file_id", "path", "ticker", "status"), f"{store}/skipped_files", "file_id")


def price_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar lines stored from the downloaded price files."""
    files, store = tables.fetched_files(spark, data_dir), run_dir(spark, "price_files")
    ingest_price_files(files, store)
    return sinks.read_stored(spark, f"{store}/bar_lines", FL.parse_price_files(files).drop("file_id").schema)


def option_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Option listing lines stored from the downloaded options files."""
    files, store = tables.fetched_files(spark, data_dir), run_dir(spark, "option_files")
    ingest_option_files(files, store)
    return sinks.read_stored(spark, f"{store}/option_lines", FL.parse_option_files(files).drop("file_id").schema)


_LINES = """SELECT *, list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, chr(13) || '$', '')) AS lines
FROM fetched_files"""
_HEADER_AT = """SELECT *, coalesce(list_position(list_transform(lines, lambda l: CASE
    WHEN kind = 'price' THEN list_contains(string_split(l, ','), 'DATE')
    WHEN kind = 'options' THEN list_contains(string_split(l, ','), 'IDENTIFIER') ELSE false END), true), 0) AS pos
FROM ({lines}) f"""

SCAN_OPTIONAL_FILES_SQL = f"""SELECT file_id, path, kind, split_part(path, '/', 1) AS ticker,
  CASE WHEN body = '' THEN 'empty' WHEN pos = 0 THEN 'no_header' WHEN n = 0 THEN 'header_only' ELSE 'data' END AS status,
  CASE WHEN body <> '' AND pos > 0 THEN n ELSE 0 END AS data_lines
FROM (SELECT *, CASE WHEN pos > 0 THEN len(list_filter(lines[pos + 1:], lambda l: l <> '')) ELSE 0 END AS n
      FROM ({_HEADER_AT.format(lines=_LINES)}) h) x"""

SCAN_CSV_PREAMBLE_SQL = f"""SELECT file_id, path,
  CASE WHEN pos > 1 THEN array_to_string(lines[1:pos - 1], chr(10)) END AS preamble,
  CASE WHEN pos > 0 THEN string_split(lines[pos], ',') END AS header_columns
FROM ({_HEADER_AT.format(lines=_LINES)}) h WHERE body <> ''"""
