"""Readers for the stored input tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.features import silver_features
from candlewick.schemas import PAIRS_SCHEMA, REQUESTS_SCHEMA
from candlewick.sources.landing import read_landing
from candlewick.sources.tables import parquet_scan, read_silver, write_silver
from candlewick.storage import new_run_dir, read_parquet_table, table_path


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bronze bar table (raises FileNotFoundError if it is missing)."""
    return parquet_scan(spark, table_path(tables_dir, "kline_bronze"))


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed exchange responses."""
    return read_landing(spark, table_path(tables_dir, "kline_landing"))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged forecast requests."""
    return read_parquet_table(spark, table_path(tables_dir, "forecast_requests"), REQUESTS_SCHEMA)


def pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry of trading pairs."""
    return read_parquet_table(spark, table_path(tables_dir, "trading_pairs"), PAIRS_SCHEMA)


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver derived from the stored bronze table, stored once in a run folder and read back.

    Reports use silver in several branches (newest bars, 24-hour windows, trends, volumes);
    reading a stored table lets each branch scan Parquet, with time bounds pruned at the scan,
    instead of recomputing the feature windows per branch.
    """
    path = f"{new_run_dir(spark, 'silver')}/silver"
    write_silver(silver_features(bronze(spark, tables_dir)), path)
    return read_silver(spark, path)
