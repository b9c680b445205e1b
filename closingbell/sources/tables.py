"""Read the loaded tables of one data folder with their declared schemas.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Reading with a declared schema skips footer-driven inference and keeps every
text field text; Spark still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "daily_bars")


def option_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "option_listings")


def companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "companies")


def ticker_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticker_list")


def holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "holdings")


def trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trades")


def download_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "download_folder")


def fetched_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fetched_files")
