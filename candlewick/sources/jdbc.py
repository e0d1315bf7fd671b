"""The serving database: export silver to a relational table and read it back in slices.

Writes go through Spark's JDBC writer in parallel batches and replace the table; reads split
the table into ranges of ``open_time_ts`` so that each task reads one slice. Spark's slices
are half-open, the first also takes NULLs and the last is open-ended, so every row is read
exactly once whatever the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.reports import market_summary
from candlewick.schemas import SILVER_COLUMNS

STRING_COLUMN_TYPES = "symbol VARCHAR(64)"


def export_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    *,
    partitions: int = 8,
    batch_size: int = 10_000,
) -> None:
    """Replace ``table`` with the rows of ``df``; raises if the write fails."""
    writer = (
        df.coalesce(partitions)
        .write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("numPartitions", partitions)
        .option("createTableColumnTypes", STRING_COLUMN_TYPES)
    )
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def export_silver_jdbc(silver: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace the serving table with the silver rows."""
    export_jdbc(silver.select(*SILVER_COLUMNS), url, table, properties)


def time_bounds(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None):
    """Least and greatest ``open_time_ts`` in the table, computed by the database."""
    reader = spark.read.format("jdbc").option("url", url).option(
        "query", f"SELECT MIN(open_time_ts) AS lo, MAX(open_time_ts) AS hi FROM {table}"
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    row = reader.load().first()
    return row["lo"], row["hi"]


def serving_table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    *,
    slices: int = 8,
) -> DataFrame:
    """Read the serving table in ``slices`` parallel ranges of ``open_time_ts``."""
    lo, hi = time_bounds(spark, url, table, properties)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if lo is not None:
        reader = (
            reader.option("partitionColumn", "open_time_ts")
            .option("lowerBound", lo.isoformat(sep=" "))
            .option("upperBound", hi.isoformat(sep=" "))
            .option("numPartitions", slices)
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[F.col(c) for c in SILVER_COLUMNS])


def serving_market_summary(
    spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """The market summary computed from the serving table, read in slices."""
    return market_summary(serving_table_scan(spark, url, table, properties))
