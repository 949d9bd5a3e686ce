"""Readers of the input tables stored as Parquet.

A data folder holds ``listings.parquet``, ``daily_prices.parquet``,
``quote_lines.parquet`` and ``share_line_bars.parquet``.  Each reader declares its schema, so a changed
file fails loudly instead of being re-typed, and Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bourse import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.LISTINGS).parquet(table_path(data_dir, "listings"))


def read_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.DAILY_PRICES).parquet(table_path(data_dir, "daily_prices"))


def read_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.QUOTE_LINES).parquet(table_path(data_dir, "quote_lines"))


def read_share_line_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.SHARE_LINE_BARS).parquet(table_path(data_dir, "share_line_bars"))
