"""Readers: stored Parquet tables, raw CSV downloads and JSON exports."""
